"""Similarity between competitors and between tracks: shared genres, taste and voters.

Voters and tracks are compared as sparse products: they meet only through a
shared track or voter. A key shared by very many members is spread over
several tasks by its measured size (see :func:`axis_pairs`). Genre sets are
compared as sets, each once however many members hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteleague.operators.grid import CELLS_PER_PIECE, axis_pairs
from voteleague.operators.ranking import number_rows_spread, top_rows
from voteleague.operators.votes import BY_ROUND
from voteleague.plans.enrichment import ENRICHED_SQL_CTE as _ENRICHED
from voteleague.plans.genres import submission_genres
from voteleague.session import checkpoint_root, written_once
from voteleague.sources.league import League

NEIGHBOURS = 5
# Two blocks of so many genre sets are compared at a time.
SETS_PER_BLOCK = 4096
# A voter's likes travel in lists of at most so many.
LIKES_PER_LIST = 1024


def genre_similarity(lg: League, k: int = NEIGHBOURS) -> DataFrame:
    """For each submitter id, the ``k`` others whose genre sets are most alike (Jaccard).

    A set holds the distinct genres of all the submitter's submissions.
    Candidates share at least one genre; ties go to the smaller id.

    Submitters with the same set are collapsed first. The different sets of a
    season are dealt into blocks, and each pair of blocks is compared as one
    matrix product, which passes on only the ``k`` nearest of every set. A task
    holds two blocks at a time, however large the season is.
    """
    sets = _genre_sets(lg)
    different = _different_sets(sets)
    blocks = different.groupBy("season").agg(F.ceil(F.count(F.lit(1)) / SETS_PER_BLOCK).cast("int").alias("blocks"))
    dealt = different.join(blocks, "season").withColumn("block", F.pmod(F.hash("leader"), "blocks"))
    # A block meets itself and every other block once.
    low, high = F.least("block", "other"), F.greatest("block", "other")
    met = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("season", low.alias("low"), high.alias("high"), "block", "leader", "genres"))
    between = met.groupBy("season", "low", "high").applyInPandas(
        _nearest_sets(k), "season int, s string, t string, shared bigint, jaccard double")
    return _nearest_members(sets, between, k)


def _nearest_sets(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For two blocks of sets, the ``k`` of the other block most like each set, the smaller leader on ties."""
    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("leader", ignore_index=True)
        sizes = rows["genres"].str.len().to_numpy()
        names, genre = np.unique(np.concatenate(rows["genres"].to_numpy()), return_inverse=True)
        owner = np.repeat(np.arange(len(rows)), sizes)
        block, leader = rows["block"].to_numpy(), rows["leader"].to_numpy()
        low, high = (np.flatnonzero(block == rows[side].iat[0]) for side in ("low", "high"))
        found = []
        for mine, others in [(low, high)] if len(low) == len(rows) else [(low, high), (high, low)]:
            for start in range(0, len(mine), 1024):
                some = mine[start:start + 1024]
                shared = np.zeros((len(some), len(others)), np.float32)
                for first in range(0, len(names), 1024):
                    held = np.zeros((len(rows), min(1024, len(names) - first)), np.float32)
                    here = (genre >= first) & (genre < first + 1024)
                    held[owner[here], genre[here] - first] = 1
                    shared += held[some] @ held[others].T
                alike = shared / (sizes[some][:, None] + sizes[others] - shared.astype(np.float64))
                alike[some[:, None] == others] = 0
                line = np.arange(len(some))
                for _ in range(min(k, len(others))):
                    best = alike.argmax(axis=1)
                    kept = alike[line, best] > 0
                    found.append(pd.DataFrame({
                        "s": leader[some[kept]], "t": leader[others[best[kept]]],
                        "shared": shared[line, best][kept].astype(np.int64), "jaccard": alike[line, best][kept]}))
                    alike[line, best] = 0
        out = pd.concat(found, ignore_index=True)
        out.insert(0, "season", rows["season"].iat[0])
        return out

    return nearest


def _genre_sets(lg: League) -> DataFrame:
    """(season, submitter_id, leader, genres): each submitter's distinct genres, as sorted numbers.

    ``leader`` is the smallest submitter id of the season with the same set and stands for it.
    """
    # Each member's genres feed several branches: written once.
    checkpoint_root(lg.submissions.sparkSession)
    members = (submission_genres(lg, "season", "submitter_id").where("season IS NOT NULL")
               .distinct().checkpoint())
    numbers = number_rows_spread(members.select("genre").distinct(), [], [F.asc("genre")], name="number")
    sets = (members.join(numbers, "genre").groupBy("season", "submitter_id")
            .agg(F.array_sort(F.collect_list("number")).alias("genres")))
    leaders = sets.groupBy("season", "genres").agg(F.min("submitter_id").alias("leader"))
    return sets.join(leaders, ["season", "genres"]).select("season", "submitter_id", "leader", "genres").checkpoint()


def _different_sets(sets: DataFrame) -> DataFrame:
    return sets.where("submitter_id = leader").select("season", "leader", "genres")


def _nearest_members(sets: DataFrame, between: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest others of every member, given how alike different sets are.

    ``between`` has (season, s, t, shared, jaccard) for the leaders s and t of
    two sets: at least the ``k`` nearest t of every s, the smaller first on ties.
    Each set keeps its ``k + 1`` best candidates (the first ``k`` members of
    other sets, and ``k + 1`` of its own, which are at Jaccard 1); a member's
    neighbours are that list without itself.
    """
    between = top_rows(between, ["season", "s"], [F.desc("jaccard"), F.asc("t")], k, name="_t")
    first = top_rows(sets.select("season", "leader", "submitter_id", F.size("genres").cast("bigint").alias("size")),
                     ["season", "leader"], [F.asc("submitter_id")], k + 1, name="_r")
    others = (between.join(first.where(F.col("_r") <= k)
                           .select("season", F.col("leader").alias("t"),
                                   F.col("submitter_id").alias("b")), ["season", "t"])
              .select("season", "s", "b", "shared", "jaccard"))
    own = first.select("season", F.col("leader").alias("s"), F.col("submitter_id").alias("b"),
                       F.col("size").alias("shared"), F.lit(1.0).alias("jaccard"))
    candidates = top_rows(others.unionByName(own), ["season", "s"],
                          [F.desc("jaccard"), F.asc("b")], k + 1, name="_c")
    paired = (sets.select("season", F.col("leader").alias("s"), F.col("submitter_id").alias("a"))
              .join(candidates, ["season", "s"])
              .where(F.col("a") != F.col("b")))
    best = top_rows(paired, ["season", "a"], [F.desc("jaccard"), F.asc("b")], k)
    return best.select("season", "a", "b", "shared", F.col("jaccard").cast("double"))


def genre_similarity_lsh(lg: League, k: int = NEIGHBOURS, orders: int = 12, depth: int = 6,
                         reach: int = 32) -> DataFrame:
    """Like :func:`genre_similarity`, for seasons where nearly everyone shares a genre.

    The distinct sets of a season are put in several orders, each by ``depth``
    MinHash values: the more alike two sets are, the more of these they share,
    and the closer they come to stand. Each set is compared with the sets up to
    at least ``reach`` places away in every order, so the work grows with the
    number of sets, however many of them hold the same genre. Equal sets need no
    search, and seasons with at most ``reach`` different sets are compared in
    full. Similarities are exact; a few of the nearest others may be missed.
    """
    sets = _genre_sets(lg)

    def smallest_hash(seed: int) -> Column:
        return F.array_min(F.transform("genres", lambda genre: F.xxhash64(F.lit(seed), genre)))

    def hashes(order: int) -> Column:
        return F.array(*[smallest_hash(order * depth + i) for i in range(depth)])

    placed = number_rows_spread(
        _different_sets(sets).select("season", "leader", "genres", F.posexplode(
            F.array(*[hashes(i) for i in range(orders)])).alias("order", "hashes")),
        ["season", "order"], [F.asc("hashes"), F.asc("leader")], name="place")
    blocks = placed.select("season", "order", "leader", "genres", F.floor((F.col("place") - 1) / reach).alias("block"))
    # A block meets itself and both its neighbours.
    around = F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1))
    pairs = (blocks.select("season", "order", "block", F.col("leader").alias("s"), F.col("genres").alias("gs"))
             .join(blocks.select("season", "order", around.alias("block"), F.col("leader").alias("t"),
                                 F.col("genres").alias("gt")), ["season", "order", "block"])
             .where(F.col("s") != F.col("t"))
             .withColumn("shared", F.size(F.array_intersect("gs", "gt")).cast("bigint")).where("shared > 0")
             .withColumn("jaccard", F.col("shared") / (F.size("gs") + F.size("gt") - F.col("shared"))))
    # A set stands in one block of an order, so its nearest there are chosen where the block was joined.
    near = top_rows(pairs.select("season", "order", "block", "s", "t", "shared", "jaccard"),
                    ["season", "order", "block", "s"], [F.desc("jaccard"), F.asc("t")], k, name="_n")
    between = near.select("season", "s", "t", "shared", "jaccard").distinct()
    return _nearest_members(sets, between, k)


def taste_similarity(lg: League) -> DataFrame:
    """Cosine similarity of voter ids over the points they gave each (round, track).

    A voter's vector holds, per (round_id, track_uri), the sum of its
    non-NULL points. Pairs a < b are listed when they share a coordinate
    where both sums are non-zero; ``common`` counts such coordinates.
    """
    # Dealt by voter, the votes are summed up and give each voter's norm in the same task.
    mine = Window.partitionBy("season", "voter_id")
    vectors = (lg.votes.where(F.col("points").isNotNull()).select(*BY_ROUND, "voter_id", "points")
               .repartition("season", "voter_id")
               .groupBy(*BY_ROUND, "voter_id").agg(F.sum("points").alias("v"))
               .withColumn("squares", F.sum(F.col("v") * F.col("v")).over(mine)).where(F.col("v") != 0))
    vectors = written_once(vectors, "taste-vectors")
    left = vectors.select(*BY_ROUND, *[F.col(c).alias(n) for c, n in (("voter_id", "a"), ("v", "va"), ("squares", "na"))])
    right = vectors.select(*BY_ROUND, *[F.col(c).alias(n) for c, n in (("voter_id", "b"), ("v", "vb"), ("squares", "nb"))])
    pairs = (axis_pairs(left, right, on=BY_ROUND)
             .where(F.col("a") < F.col("b"))
             .groupBy("season", "a", "b").agg(
                 F.count(F.lit(1)).alias("common"),
                 F.sum(F.col("va") * F.col("vb")).alias("dot"),
                 F.max("na").alias("na"), F.max("nb").alias("nb")))
    norms = F.sqrt(F.col("na").cast("double")) * F.sqrt(F.col("nb").cast("double"))
    return pairs.select("season", "a", "b", "common", (F.col("dot") / norms).alias("cosine"))


def also_liked_tracks(lg: League, k: int = 10) -> DataFrame:
    """For each track, the ``k`` others most often liked by the same voters, over all seasons.

    A voter likes a track in a season where the sum of their points on it, in
    all rounds, is above 0. ``together`` counts the (season, voter) pairs that
    like both tracks and ``likes`` those that like ``track_uri``. Ties go to
    the smaller track.

    Tracks are numbered in the order of their URIs. Every like then brings its
    track the voter's other likes as a list of numbers, so pairs of tracks are
    never shuffled or stored one by one: each task counts them for its own
    tracks and passes on ``k`` partners of each. What a voter with very many
    likes adds is spread over tasks.
    """
    # The likes are numbered, counted and paired: written once.
    checkpoint_root(lg.votes.sparkSession)
    likes = (lg.votes.groupBy("season", "voter_id", "track_uri").agg(F.sum("points").alias("points"))
             .where("points > 0 AND track_uri IS NOT NULL").drop("points").checkpoint())
    tracks = number_rows_spread(likes.groupBy("track_uri").agg(F.count(F.lit(1)).alias("likes")),
                                [], [F.asc("track_uri")], name="track").checkpoint()
    numbered = (likes.join(tracks.select("track_uri", "track"), "track_uri")
                .select("season", "voter_id", "track").checkpoint())
    lists = (numbered.groupBy("season", "voter_id").agg(F.collect_list("track").alias("liked"))
             .select("season", "voter_id", F.explode(F.transform(
                 F.sequence(F.lit(1), F.size("liked"), F.lit(LIKES_PER_LIST)),
                 lambda start: F.slice("liked", start, LIKES_PER_LIST))).alias("others")))
    beside = (axis_pairs(numbered, lists, on=("season", "voter_id"), cells=CELLS_PER_PIECE // LIKES_PER_LIST)
              .select("track", "others").repartition("track").sortWithinPartitions("track"))
    best = beside.mapInArrow(_most_common_partners(k), "track int, rank int, other int, together bigint")
    names = tracks.select(F.col("track").alias("other"), F.col("track_uri").alias("also_liked"))
    return (best.join(names, "other").join(tracks, "track")
            .select("track_uri", "rank", "also_liked", "together", "likes"))


def _most_common_partners(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per ``track``, the ``k`` numbers found most often in its ``others``, the smaller first on ties.

    Rows come sorted by track. A track's counts are held until the next track begins.
    """
    def best(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        track, other = pairs >> 32, pairs & 0xFFFFFFFF
        order = np.lexsort((other, -counts, track))
        track, other, counts = track[order], other[order], counts[order]
        rank = np.arange(len(track)) - np.searchsorted(track, track) + 1
        kept = rank <= k
        return pa.RecordBatch.from_arrays(
            [pa.array(track[kept].astype(np.int32)), pa.array(rank[kept].astype(np.int32)),
             pa.array(other[kept].astype(np.int32)), pa.array(counts[kept])],
            names=["track", "rank", "other", "together"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                others = rows.column("others")
                track = np.repeat(rows.column("track").to_numpy(zero_copy_only=False).astype(np.int64),
                                  others.value_lengths().to_numpy(zero_copy_only=False))
                other = others.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                found, counts = np.unique((track << 32 | other)[track != other], return_counts=True)
                both, place = np.unique(np.concatenate([held, found]), return_inverse=True)
                total = np.zeros(len(both), np.int64)
                np.add.at(total, place, np.concatenate([held_counts, counts]))
                done = np.searchsorted(both, track[-1] << 32)
                if done:
                    yield best(both[:done], total[:done])
                held, held_counts = both[done:], total[done:]
        if len(held):
            yield best(held, held_counts)

    return count


# DuckDB statements stating what each report returns.

GENRE_SIMILARITY_SQL = f"""
WITH {_ENRICHED},
members AS (
  SELECT DISTINCT season, submitter_id, genre FROM (
    SELECT season, submitter_id, unnest(artist_genres || track_tags) AS genre FROM enriched)
  WHERE genre IS NOT NULL),
sizes AS (SELECT season, submitter_id, count(*) AS n FROM members GROUP BY ALL),
shared_pairs AS (
  SELECT x.season, x.submitter_id AS a, y.submitter_id AS b, count(*) AS shared
  FROM members x JOIN members y ON y.season = x.season AND y.genre = x.genre
   AND y.submitter_id <> x.submitter_id
  GROUP BY ALL),
scored AS (
  SELECT p.*, p.shared / (sa.n + sb.n - p.shared) AS jaccard
  FROM shared_pairs p JOIN sizes sa ON sa.season = p.season AND sa.submitter_id = p.a
  JOIN sizes sb ON sb.season = p.season AND sb.submitter_id = p.b)
SELECT season, a, b, shared, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY season, a ORDER BY jaccard DESC, b) AS r FROM scored)
WHERE r <= 5
"""

TASTE_SIMILARITY_SQL = """
WITH vec AS (
  SELECT season, round_id, track_uri, voter_id, sum(points) AS v
  FROM votes WHERE points IS NOT NULL GROUP BY ALL),
norms AS (SELECT season, voter_id, sqrt(sum(v * v)) AS n FROM vec GROUP BY ALL),
pairs AS (
  SELECT x.season, x.voter_id AS a, y.voter_id AS b, count(*) AS common, sum(x.v * y.v) AS dot
  FROM vec x JOIN vec y ON y.season = x.season AND y.round_id = x.round_id
   AND y.track_uri = x.track_uri AND x.voter_id < y.voter_id
  WHERE x.v <> 0 AND y.v <> 0
  GROUP BY ALL)
SELECT p.season, p.a, p.b, p.common, p.dot / (na.n * nb.n) AS cosine
FROM pairs p JOIN norms na ON na.season = p.season AND na.voter_id = p.a
JOIN norms nb ON nb.season = p.season AND nb.voter_id = p.b
"""

ALSO_LIKED_TRACKS_SQL = """
WITH likes AS (
  SELECT season, voter_id, track_uri FROM votes GROUP BY ALL HAVING sum(points) > 0),
pairs AS (
  SELECT x.track_uri, y.track_uri AS also_liked, count(*) AS together
  FROM likes x JOIN likes y ON y.season = x.season AND y.voter_id = x.voter_id AND y.track_uri <> x.track_uri
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_uri ORDER BY together DESC, also_liked) AS rank FROM pairs)
SELECT track_uri, rank, also_liked, together, (SELECT count(*) FROM likes l WHERE l.track_uri = r.track_uri) AS likes
FROM ranked r WHERE rank <= 10
"""
