"""Genre reports over each submission's tag list.

A submission's list is its artist genres followed by its track tags,
duplicates kept, and NULL when either part is NULL (so one failed lookup
hides the other). Lists are exploded where they are counted; no report
gathers a list of lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.functions import genre_list, song_label
from voteleague.operators.ranking import number_rows_spread, top_rows
from voteleague.operators.votes import BY_ROUND, roster, scope_keys, vote_totals
from voteleague.plans.enrichment import ENRICHED_SQL_CTE as _TAGS_CTE
from voteleague.plans.enrichment import enriched_submissions
from voteleague.sources.league import League

TOP_K = 50


def submission_genres(lg: League, *keys: str) -> DataFrame:
    """One row per genre occurrence of every submission: ``keys`` plus ``genre``."""
    subs = enriched_submissions(lg)
    exploded = subs.select(*keys, F.explode(genre_list()).alias("genre"))
    return exploded.where(F.col("genre").isNotNull())


def submitted_genres(lg: League, min_count: int = 1, name: str | None = None) -> DataFrame:
    """How often each genre occurs across each submitter name's submissions.

    ``name`` keeps one person's rows; the filter reaches the roster before the join.
    """
    per_id = (submission_genres(lg, "season", "submitter_id")
              .groupBy("season", "submitter_id", "genre").agg(F.count(F.lit(1)).alias("n")))
    people = roster(lg.competitors, "submitter_id", "submitter")
    if name is not None:
        people = people.where(F.col("submitter") == F.lit(name))
    joined = per_id.join(people, ["season", "submitter_id"])
    counts = joined.groupBy("season", "submitter", "genre").agg(F.sum("n").alias("cnt"))
    return counts.where(F.col("cnt") >= min_count).select("season", "submitter", "genre", "cnt")


def _genres_by_voter(votes: DataFrame, occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each vote row with each genre among the matching ``occurrences``, and how many ``times`` it occurs.

    A vote takes its genres as one list to the task that holds its voter, so
    counting them per voter shuffles a row for each vote, not for each genre.
    """
    lists = (occurrences.groupBy(*keys, "genre").agg(F.count(F.lit(1)).alias("times"))
             .groupBy(*keys).agg(F.collect_list(F.struct("genre", "times")).alias("genres")))
    rest = [c for c in votes.columns if c not in keys or c == "season"]
    return (votes.join(lists, list(keys)).select(*rest, "genres").repartition("season", "voter_id")
            .select(*rest, F.inline("genres")))


def voted_genres(lg: League, min_count: int = 2, name: str | None = None,
                 vote_scope: str = "track") -> DataFrame:
    """How often each genre occurs on the tracks each voter name has a vote row for.

    Votes match submissions by track alone, whatever the points, so every
    submission of the track counts; with ``vote_scope="round"`` only the one of
    the vote's own round does. ``name`` keeps one person's rows.
    """
    keys = scope_keys(vote_scope)
    by_id = (_genres_by_voter(lg.votes.select(*keys, "voter_id"), submission_genres(lg, *keys), keys)
             .groupBy("season", "voter_id", "genre").agg(F.sum("times").alias("c")))
    people = roster(lg.competitors, "voter_id", "voter")
    if name is not None:
        people = people.where(F.col("voter") == F.lit(name))
    joined = by_id.join(people, ["season", "voter_id"])
    counts = joined.groupBy("season", "voter", "genre").agg(F.sum("c").alias("cnt"))
    return counts.where(F.col("cnt") >= min_count).select("season", "voter", "genre", "cnt")


def genre_picks(lg: League, vote_scope: str = "track") -> DataFrame:
    """Genre contributions of rostered submissions, weighted by their track's vote rows."""
    keys = scope_keys(vote_scope)
    rows = vote_totals(lg.votes, keys).select(*keys, "rows")
    copies = (lg.competitors.groupBy("season", F.col("competitor_id").alias("submitter_id"))
              .agg(F.count(F.lit(1)).alias("copies")))
    subs = (enriched_submissions(lg)
            .select(*keys, "submitter_id", song_label().alias("song"),
                    F.explode(genre_list()).alias("genre"))
            .where(F.col("genre").isNotNull()))
    joined = subs.join(copies, ["season", "submitter_id"]).join(rows, list(keys))
    return joined.groupBy("season", "genre").agg(
        F.sum(F.col("copies") * F.col("rows")).alias("picked"),
        F.min("song").alias("example_song"))


def genre_popularity(lg: League, k: int = TOP_K, vote_scope: str = "track") -> DataFrame:
    """Top ``k`` genres per season, each occurrence weighted by its track's vote rows.

    Votes match by track alone; unvoted tracks add nothing. ``example_song``
    is the smallest song contributing to the genre.
    """
    ranked = top_rows(genre_picks(lg, vote_scope), ["season"], [F.desc("picked"), F.asc("genre")], k)
    return ranked.select("season", "rank", "genre", "example_song", "picked")


def genre_unpopularity(lg: League, k: int = TOP_K, vote_scope: str = "track") -> DataFrame:
    """Bottom ``k`` voted genres per season, weighted as in :func:`genre_popularity`."""
    ranked = top_rows(genre_picks(lg, vote_scope), ["season"], [F.asc("picked"), F.asc("genre")], k)
    return ranked.select("season", "rank", "genre", "example_song", "picked")


def submitter_genre_sets(lg: League) -> DataFrame:
    """The sorted distinct genres each submitter name has submitted in a season.

    A submitter whose lists are all NULL or empty keeps a row with ``[]``.
    """
    names = roster(lg.competitors, "submitter_id", "submitter")
    subs = enriched_submissions(lg).select("season", "submitter_id").distinct()
    everyone = subs.join(names, ["season", "submitter_id"]).select("season", "submitter").distinct()
    genres = (submission_genres(lg, "season", "submitter_id").distinct()
              .join(names, ["season", "submitter_id"])
              .groupBy("season", "submitter")
              .agg(F.array_sort(F.collect_set("genre")).alias("genres")))
    genres = genres.withColumnRenamed("season", "_s").withColumnRenamed("submitter", "_n")
    same = (F.col("season") == F.col("_s")) & F.col("submitter").eqNullSafe(F.col("_n"))
    sets = everyone.join(genres, same, "left").select(
        "season", "submitter", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))
    ranked = number_rows_spread(sets, ["season"], [F.asc_nulls_last("submitter")])
    return ranked.select("season", "rank", "submitter", "genres")


def genre_affinity(lg: League) -> DataFrame:
    """Net points each voter id gave each genre, votes matched by round.

    A vote gives its points once to every distinct genre of the submission.
    """
    occurrences = (enriched_submissions(lg)
                   .select(*BY_ROUND, F.explode(F.array_distinct(genre_list())).alias("genre"))
                   .where(F.col("genre").isNotNull()))
    voted = _genres_by_voter(lg.votes.select(*BY_ROUND, "voter_id", "points"), occurrences, BY_ROUND)
    out = voted.groupBy("season", "voter_id", "genre").agg(
        F.coalesce(F.sum(F.col("points") * F.col("times")), F.lit(0)).cast("bigint").alias("points"),
        F.sum("times").alias("votes"))
    return out.select("season", "voter_id", "genre", "points", "votes")


# DuckDB statements stating what each report returns; they enrich first.

GENRES_CTE = _TAGS_CTE + """,
occurrences AS (
  SELECT e.*, unnest(e.artist_genres || e.track_tags) AS genre FROM enriched e)
"""

SUBMITTED_GENRES_SQL = f"""
WITH {GENRES_CTE}
SELECT c.season, c.name AS submitter, o.genre, count(*) AS cnt
FROM occurrences o JOIN competitors c ON c.season = o.season AND c.competitor_id = o.submitter_id
WHERE o.genre IS NOT NULL
GROUP BY ALL HAVING count(*) >= 1
"""

VOTED_GENRES_SQL = f"""
WITH {GENRES_CTE}
SELECT c.season, c.name AS voter, o.genre, count(*) AS cnt
FROM votes v
JOIN competitors c ON c.season = v.season AND c.competitor_id = v.voter_id
JOIN occurrences o ON o.season = v.season AND o.track_uri = v.track_uri
WHERE o.genre IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

_PICKS = f"""
WITH {GENRES_CTE},
picks AS (
  SELECT o.season, o.genre, count(*) AS picked,
         min(concat(o.artists, ' - ', o.title)) AS example_song
  FROM competitors c
  JOIN occurrences o ON o.season = c.season AND o.submitter_id = c.competitor_id
  JOIN votes v ON v.season = o.season AND v.track_uri = o.track_uri
  WHERE o.genre IS NOT NULL
  GROUP BY o.season, o.genre)
"""

GENRE_POPULARITY_SQL = _PICKS + """
SELECT * FROM (
  SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY picked DESC, genre)
         AS INTEGER) AS rank, genre, example_song, picked FROM picks)
WHERE rank <= 50
"""

GENRE_UNPOPULARITY_SQL = _PICKS + """
SELECT * FROM (
  SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY picked ASC, genre)
         AS INTEGER) AS rank, genre, example_song, picked FROM picks)
WHERE rank <= 50
"""

SUBMITTER_GENRE_SETS_SQL = f"""
WITH {GENRES_CTE},
sets AS (
  SELECT c.season, c.name AS submitter,
         coalesce(list_sort(list_distinct(list(o.genre))), []) AS genres
  FROM competitors c
  JOIN occurrences o ON o.season = c.season AND o.submitter_id = c.competitor_id
  GROUP BY c.season, c.name
  UNION ALL
  SELECT DISTINCT c.season, c.name, CAST([] AS VARCHAR[])
  FROM competitors c JOIN enriched e ON e.season = c.season AND e.submitter_id = c.competitor_id),
merged AS (
  SELECT season, submitter, list_sort(list_distinct(flatten(list(genres)))) AS genres
  FROM sets GROUP BY season, submitter)
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY submitter ASC NULLS LAST)
       AS INTEGER) AS rank, submitter, genres
FROM merged
"""

GENRE_AFFINITY_SQL = f"""
WITH {_TAGS_CTE},
dist AS (
  SELECT season, round_id, track_uri,
         unnest(list_distinct(artist_genres || track_tags)) AS genre FROM enriched)
SELECT v.season, v.voter_id, d.genre, CAST(coalesce(sum(v.points), 0) AS BIGINT) AS points,
       count(*) AS votes
FROM votes v JOIN dist d ON d.season = v.season AND d.round_id = v.round_id
                        AND d.track_uri = v.track_uri
WHERE d.genre IS NOT NULL
GROUP BY ALL
"""
