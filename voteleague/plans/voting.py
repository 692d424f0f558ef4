"""Voting behaviour: point breakdowns, voter-to-submitter grids and vote audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.functions import song_label
from voteleague.operators.grid import axis_pairs, min_max_scaled, zero_filled
from voteleague.operators.ranking import number_rows
from voteleague.operators.votes import BY_ROUND, roster, vote_totals
from voteleague.session import checkpoint_root, written_once
from voteleague.sources.league import League


def _point_counts(lg: League) -> DataFrame:
    """Vote rows per (season, voter name, points), NULL points dropped."""
    per_voter = (lg.votes.where(F.col("points").isNotNull())
                 .groupBy("season", "voter_id", "points").agg(F.count(F.lit(1)).alias("n")))
    return (per_voter.join(roster(lg.competitors, "voter_id"), ["season", "voter_id"])
            .groupBy("season", "name", "points").agg(F.sum("n").alias("cnt")))


def point_breakdown(lg: League) -> DataFrame:
    """How often each voter name gave each point value, zero and negative included."""
    return _point_counts(lg).select("season", "name", "points", "cnt")


def point_matrix(lg: League) -> DataFrame:
    """Zero-filled grid of how often each voter gave each positive point value.

    The axes of a season are the voter names and point values that occur in
    its positive votes.
    """
    cells = _point_counts(lg).where((F.col("points") > 0) & F.col("name").isNotNull())
    names = cells.select("season", "name").distinct()
    values = cells.select("season", "points").distinct()
    grid = zero_filled(cells, names, values, "cnt")
    return grid.select("season", "name", "points", "cnt")


def point_matrix_wide(lg: League, season: int) -> DataFrame:
    """One season's positive point grid with one column per point value.

    The point values of a season are few (the league's point scale), so they
    are read first and become the column list.
    """
    long = point_matrix(lg.replace(
        competitors=lg.competitors.where(F.col("season") == season),
        votes=lg.votes.where(F.col("season") == season)))
    values = sorted(r[0] for r in long.select("points").distinct().collect())
    return long.groupBy("season", "name").pivot("points", values).agg(F.sum("cnt")).na.fill(0)


def point_matrix_scaled(lg: League) -> DataFrame:
    """The positive point grid, counts min-max scaled within each point value.

    A constant column keeps its raw counts, so ``scaled`` can exceed 1.
    """
    scaled = min_max_scaled(point_matrix(lg), ["season", "points"], "cnt", "scaled")
    return scaled.select("season", "name", "points", "cnt", "scaled")


def _gifts_by_name(lg: League) -> DataFrame:
    """Vote totals per (season, voter name, submitter name), votes matched by round.

    The round must exist; repeated rows on any side multiply; NULL names dropped.
    """
    per_voter = vote_totals(lg.votes, [*BY_ROUND, "voter_id"])
    existing = lg.rounds.select("season", "round_id").distinct()
    subs = (lg.submissions.select(*BY_ROUND, "submitter_id")
            .join(existing, ["season", "round_id"]))
    joined = (per_voter.join(subs, list(BY_ROUND))
              .join(roster(lg.competitors, "voter_id", "voter"), ["season", "voter_id"])
              .join(roster(lg.competitors, "submitter_id", "submitter"),
                    ["season", "submitter_id"])
              .where(F.col("voter").isNotNull() & F.col("submitter").isNotNull()))
    return joined.groupBy("season", "voter", "submitter").agg(F.sum("points").alias("points"))


def voter_submitter_matrix(lg: League, dense: bool = True) -> DataFrame:
    """Net points from each voter name to each submitter name per season.

    With ``dense`` every voter meets every submitter of the season, 0 where
    no points flowed; otherwise only pairs joined by a vote are listed.
    """
    cells = _gifts_by_name(lg).withColumn("points", F.coalesce("points", F.lit(0)).cast("bigint"))
    if not dense:
        return cells.select("season", "voter", "submitter", "points")
    # Read for both axes and for the grid.
    cells = written_once(cells, "gifts")
    voters = cells.select("season", "voter").distinct()
    submitters = cells.select("season", "submitter").distinct()
    grid = zero_filled(cells, voters, submitters, "points")
    return grid.select("season", "voter", "submitter", "points")


def voter_submitter_matrix_wide(lg: League, season: int) -> DataFrame:
    """One season's voter-to-submitter grid with one column per submitter name.

    The column names are the submitter names, so the submitter axis is read
    first; it is one season's roster, small enough for a column list. Only pairs
    joined by a vote are worked out and moved: they name every voter and every
    submitter, and each voter's row is laid out in one task, with 0 elsewhere.
    """
    checkpoint_root(lg.votes.sparkSession)
    pairs = voter_submitter_matrix(lg.replace(
        competitors=lg.competitors.where(F.col("season") == season),
        submissions=lg.submissions.where(F.col("season") == season),
        votes=lg.votes.where(F.col("season") == season),
        rounds=lg.rounds.where(F.col("season") == season)), dense=False)
    pairs = pairs.repartition("season", "voter").checkpoint()
    columns = sorted(r[0] for r in pairs.select("submitter").distinct().collect())
    return (pairs.groupBy("season", "voter").pivot("submitter", columns)
            .agg(F.sum("points")).na.fill(0))


def votes_given(lg: League, voter: str | None = None, submitter: str | None = None) -> DataFrame:
    """Every vote one person gave another, by round, numbered within each pair.

    ``voter`` and ``submitter`` filter by name; None keeps everyone.
    """
    votes = lg.votes.select(*BY_ROUND, "voter_id", "points", "comment")
    subs = lg.submissions.select(*BY_ROUND, "submitter_id", song_label().alias("song"))
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
    voters = roster(lg.competitors, "voter_id", "voter")
    submitters = roster(lg.competitors, "submitter_id", "submitter")
    if voter is not None:
        voters = voters.where(F.col("voter") == F.lit(voter))
    if submitter is not None:
        submitters = submitters.where(F.col("submitter") == F.lit(submitter))
    joined = (votes.join(subs, list(BY_ROUND)).join(rounds, ["season", "round_id"])
              .join(voters, ["season", "voter_id"]).join(submitters, ["season", "submitter_id"]))
    ranked = number_rows(joined, ["season", "voter", "submitter"],
                         [F.asc_nulls_last(c) for c in ("round", "song", "points", "comment")])
    return ranked.select("season", "rank", "voter", "submitter", "round", "song", "points",
                         "comment")


def _gifts_by_id(lg: League) -> DataFrame:
    """Point totals and row counts per (season, voter id, submitter id), by round, NULL points ignored."""
    per_voter = vote_totals(lg.votes, [*BY_ROUND, "voter_id"], where=F.col("points").isNotNull())
    subs = lg.submissions.select(*BY_ROUND, "submitter_id")
    return (per_voter.join(subs, list(BY_ROUND))
            .groupBy("season", "voter_id", "submitter_id")
            .agg(F.sum("points").alias("points"), F.sum("rows").alias("gifts")))


def vote_reciprocity(lg: League) -> DataFrame:
    """For each unordered pair of ids, the net points each gave the other.

    Votes match submissions by round; self-gifts and NULL points are ignored.
    """
    gifts = _gifts_by_id(lg).where(F.col("voter_id") != F.col("submitter_id"))
    a = F.least("voter_id", "submitter_id")
    b = F.greatest("voter_id", "submitter_id")
    forward = F.col("voter_id") == a
    pairs = gifts.groupBy("season", a.alias("a"), b.alias("b")).agg(
        F.sum(F.when(forward, F.col("points")).otherwise(0)).alias("a_to_b"),
        F.sum(F.when(~forward, F.col("points")).otherwise(0)).alias("b_to_a"),
        F.sum("gifts").alias("gifts"))
    return pairs.select("season", "a", "b", "a_to_b", "b_to_a", "gifts")


def voter_round_budgets(lg: League) -> DataFrame:
    """Points each voter spent in each round, split into up and down votes."""
    p = F.col("points")
    return lg.votes.groupBy("season", "round_id", "voter_id").agg(
        F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0)).cast("bigint").alias("up"),
        F.coalesce(F.sum(F.when(p < 0, p)), F.lit(0)).cast("bigint").alias("down"),
        F.count(F.when(p == 0, F.lit(1))).alias("zero_rows"),
        F.count(F.when(p.isNull(), F.lit(1))).alias("null_rows"),
        F.count(F.lit(1)).alias("rows"))


def voter_participation(lg: League) -> DataFrame:
    """For every round and rostered competitor id: submissions made and vote rows cast."""
    ids = lg.competitors.select("season", "competitor_id").distinct()
    rounds = lg.rounds.select("season", "round_id")
    grid = axis_pairs(ids, rounds)
    submitted = (lg.submissions.groupBy("season", "round_id", F.col("submitter_id")
                                        .alias("competitor_id"))
                 .agg(F.count(F.lit(1)).alias("submitted")))
    voted = (lg.votes.groupBy("season", "round_id", F.col("voter_id").alias("competitor_id"))
             .agg(F.count(F.lit(1)).alias("voted_rows")))
    keys = ["season", "round_id", "competitor_id"]
    out = grid.join(submitted, keys, "left").join(voted, keys, "left")
    return out.select("season", "round_id", "competitor_id",
                      F.coalesce("submitted", F.lit(0)).cast("bigint").alias("submitted"),
                      F.coalesce("voted_rows", F.lit(0)).cast("bigint").alias("voted_rows"))


def self_votes(lg: League) -> DataFrame:
    """Votes cast on one's own submission in the same round."""
    per_voter = vote_totals(lg.votes, [*BY_ROUND, "voter_id"])
    own = (lg.submissions.groupBy(*BY_ROUND, F.col("submitter_id").alias("voter_id"))
           .agg(F.count(F.lit(1)).alias("m")))
    joined = per_voter.join(own, [*BY_ROUND, "voter_id"])
    return joined.select("season", "round_id", "track_uri", "voter_id",
                         (F.col("rows") * F.col("m")).alias("rows"),
                         (F.col("points") * F.col("m")).alias("points"))


# DuckDB statements stating what each report returns.
_POINT_ROWS = """
WITH pr AS (
  SELECT c.season, c.name, v.points
  FROM votes v JOIN competitors c ON c.season = v.season AND c.competitor_id = v.voter_id
  WHERE v.points IS NOT NULL),
cells AS (SELECT season, name, points, count(*) AS cnt FROM pr
          WHERE points > 0 AND name IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT n.season, n.name, p.points, coalesce(c.cnt, 0) AS cnt
  FROM (SELECT DISTINCT season, name FROM cells) n
  JOIN (SELECT DISTINCT season, points FROM cells) p ON p.season = n.season
  LEFT JOIN cells c ON c.season = n.season AND c.name = n.name AND c.points = p.points)
"""

POINT_BREAKDOWN_SQL = _POINT_ROWS + """
SELECT season, name, points, count(*) AS cnt FROM pr GROUP BY ALL
"""

POINT_MATRIX_SQL = _POINT_ROWS + "SELECT season, name, points, cnt FROM grid"

POINT_MATRIX_SCALED_SQL = _POINT_ROWS + """
SELECT season, name, points, cnt,
       CASE WHEN max(cnt) OVER w > min(cnt) OVER w
            THEN (cnt - min(cnt) OVER w) / (max(cnt) OVER w - min(cnt) OVER w)
            ELSE CAST(cnt AS DOUBLE) END AS scaled
FROM grid WINDOW w AS (PARTITION BY season, points)
"""

VOTER_SUBMITTER_MATRIX_SQL = """
WITH cells AS (
  SELECT v.season, cv.name AS voter, cs.name AS submitter,
         CAST(coalesce(sum(v.points), 0) AS BIGINT) AS points
  FROM votes v
  JOIN submissions s ON s.season = v.season AND s.round_id = v.round_id
                    AND s.track_uri = v.track_uri
  JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id
  JOIN competitors cv ON cv.season = v.season AND cv.competitor_id = v.voter_id
  JOIN competitors cs ON cs.season = s.season AND cs.competitor_id = s.submitter_id
  WHERE cv.name IS NOT NULL AND cs.name IS NOT NULL
  GROUP BY ALL)
SELECT a.season, a.voter, b.submitter, coalesce(c.points, 0) AS points
FROM (SELECT DISTINCT season, voter FROM cells) a
JOIN (SELECT DISTINCT season, submitter FROM cells) b ON b.season = a.season
LEFT JOIN cells c ON c.season = a.season AND c.voter = a.voter AND c.submitter = b.submitter
"""

VOTES_GIVEN_SQL = """
SELECT v.season,
       CAST(row_number() OVER (PARTITION BY v.season, cv.name, cs.name
            ORDER BY r.name ASC NULLS LAST, concat(s.artists, ' - ', s.title) ASC NULLS LAST,
                     v.points ASC NULLS LAST,
                     v.comment ASC NULLS LAST) AS INTEGER) AS rank,
       cv.name AS voter, cs.name AS submitter, r.name AS round,
       concat(s.artists, ' - ', s.title) AS song, v.points, v.comment
FROM votes v
JOIN submissions s ON s.season = v.season AND s.round_id = v.round_id AND s.track_uri = v.track_uri
JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id
JOIN competitors cv ON cv.season = v.season AND cv.competitor_id = v.voter_id
JOIN competitors cs ON cs.season = s.season AND cs.competitor_id = s.submitter_id
"""

VOTE_RECIPROCITY_SQL = """
WITH g AS (
  SELECT v.season, v.voter_id, s.submitter_id, v.points
  FROM votes v
  JOIN submissions s ON s.season = v.season AND s.round_id = v.round_id
                    AND s.track_uri = v.track_uri
  WHERE v.points IS NOT NULL AND v.voter_id <> s.submitter_id)
SELECT season, least(voter_id, submitter_id) AS a, greatest(voter_id, submitter_id) AS b,
       CAST(coalesce(sum(points) FILTER (WHERE voter_id < submitter_id), 0) AS BIGINT) AS a_to_b,
       CAST(coalesce(sum(points) FILTER (WHERE voter_id > submitter_id), 0) AS BIGINT) AS b_to_a,
       count(*) AS gifts
FROM g GROUP BY ALL
"""

VOTER_ROUND_BUDGETS_SQL = """
SELECT season, round_id, voter_id,
       CAST(coalesce(sum(points) FILTER (WHERE points > 0), 0) AS BIGINT) AS up,
       CAST(coalesce(sum(points) FILTER (WHERE points < 0), 0) AS BIGINT) AS down,
       count(*) FILTER (WHERE points = 0) AS zero_rows,
       count(*) FILTER (WHERE points IS NULL) AS null_rows,
       count(*) AS rows
FROM votes GROUP BY ALL
"""

VOTER_PARTICIPATION_SQL = """
SELECT r.season, r.round_id, c.competitor_id,
       (SELECT count(*) FROM submissions s WHERE s.season = r.season AND s.round_id = r.round_id
          AND s.submitter_id = c.competitor_id) AS submitted,
       (SELECT count(*) FROM votes v WHERE v.season = r.season AND v.round_id = r.round_id
          AND v.voter_id = c.competitor_id) AS voted_rows
FROM rounds r JOIN (SELECT DISTINCT season, competitor_id FROM competitors) c
  ON c.season = r.season
"""

SELF_VOTES_SQL = """
SELECT v.season, v.round_id, v.track_uri, v.voter_id, count(*) AS rows,
       CAST(sum(v.points) AS BIGINT) AS points
FROM votes v
JOIN submissions s ON s.season = v.season AND s.round_id = v.round_id
                  AND s.track_uri = v.track_uri AND s.submitter_id = v.voter_id
GROUP BY ALL
"""
