"""Leaderboards and song, artist and unvoted-song rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.functions import song_label
from voteleague.operators.ranking import number_rows_spread, top_rows
from voteleague.operators.votes import roster, scope_keys, vote_totals
from voteleague.sources.league import League

TOP_K = 50


def _submissions_with_votes(lg: League, vote_scope: str) -> DataFrame:
    """Competitor-submission rows joined to their vote totals.

    One row per (competitor row, submission row) whose track has a vote row;
    ``points`` is the sum over the matching votes. Summing it over any grouping
    equals summing the raw joined vote rows, repeated rows included.
    """
    keys = list(scope_keys(vote_scope))
    totals = vote_totals(lg.votes, keys)
    subs = lg.submissions.select(*keys, "submitter_id", "artists", "title")
    return (roster(lg.competitors, "submitter_id")
            .join(subs, ["season", "submitter_id"])
            .join(totals, keys))


def points_by_name(lg: League, vote_scope: str = "track") -> DataFrame:
    """The rows of :func:`leaderboard` without their ranks."""
    joined = _submissions_with_votes(lg, vote_scope)
    return joined.groupBy("season", "name").agg(F.sum("points").alias("points"))


def leaderboard(lg: League, vote_scope: str = "track") -> DataFrame:
    """Total points received per competitor name in each season, ranked.

    With ``vote_scope="track"`` a vote counts for every submission of its
    track in the season, in any round; with ``"round"`` only for the
    submission of its own round. Names are compared exactly, so namesakes
    merge. Submitters whose tracks got no vote row are absent.
    """
    ranked = number_rows_spread(points_by_name(lg, vote_scope), ["season"],
                                [F.desc_nulls_last("points"), F.asc_nulls_last("name")])
    return ranked.select("season", "rank", "name", "points")


def leaderboard_by_round(lg: League) -> DataFrame:
    """The leaderboard with each vote counted only for the submission of its own round."""
    return leaderboard(lg, vote_scope="round")


def song_popularity(lg: League, k: int = TOP_K, vote_scope: str = "track") -> DataFrame:
    """Top ``k`` songs per season by points received, with everyone who submitted them.

    A song is the text ``artists - title``; a song submitted twice counts each
    vote once per submission.
    """
    joined = _submissions_with_votes(lg, vote_scope).withColumn("song", song_label())
    names = F.array_sort(F.collect_set("name"))
    agg = joined.groupBy("season", "song").agg(
        F.sum("points").alias("points"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("name"),
    )
    ranked = top_rows(agg, ["season"], [F.desc_nulls_last("points"), F.asc_nulls_last("song")], k)
    return ranked.select("season", "rank", "song", "name", "points")


def song_unpopularity(lg: League, k: int = TOP_K, vote_scope: str = "track") -> DataFrame:
    """Bottom ``k`` (song, submitter name) pairs per season by points received."""
    joined = _submissions_with_votes(lg, vote_scope).withColumn("song", song_label())
    agg = joined.groupBy("season", "song", "name").agg(F.sum("points").alias("points"))
    ranked = top_rows(agg, ["season"], [F.asc_nulls_last("points"), F.asc_nulls_last("song"),
                                        F.asc_nulls_last("name")], k)
    return ranked.select("season", "rank", "song", "name", "points")


def _artist_counts(lg: League) -> DataFrame:
    subs = lg.submissions.select("season", "submitter_id", "artists")
    joined = roster(lg.competitors, "submitter_id").join(subs, ["season", "submitter_id"])
    return (joined.groupBy("season", F.col("artists").alias("artist"))
            .agg(F.count("artists").alias("picked")))


def artist_popularity(lg: League, k: int = TOP_K) -> DataFrame:
    """Top ``k`` artist strings per season by submissions from rostered competitors.

    The whole artist string is the group, never split; the NULL group counts 0.
    """
    ranked = top_rows(_artist_counts(lg), ["season"],
                      [F.desc("picked"), F.asc_nulls_last("artist")], k)
    return ranked.select("season", "rank", "artist", "picked")


def artist_unpopularity(lg: League, k: int = TOP_K) -> DataFrame:
    """Bottom ``k`` artist strings per season by submissions from rostered competitors."""
    ranked = top_rows(_artist_counts(lg), ["season"],
                      [F.asc("picked"), F.asc_nulls_last("artist")], k)
    return ranked.select("season", "rank", "artist", "picked")


def unvoted_submissions(lg: League, vote_scope: str = "track") -> DataFrame:
    """How many unvoted rows each (season, song, name, round) has, as ``copies``.

    A submission with no vote row counts once, and once for every vote row of
    its track with NULL points; a vote of zero points counts as a vote.
    """
    keys = list(scope_keys(vote_scope))
    totals = vote_totals(lg.votes, keys)
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
    subs = lg.submissions.select("season", "round_id", "track_uri", "submitter_id",
                                 song_label().alias("song"))
    joined = (subs.join(roster(lg.competitors, "submitter_id"), ["season", "submitter_id"])
              .join(rounds, ["season", "round_id"])
              .join(totals, keys, "left"))
    copies = F.when(F.col("rows").isNull(), F.lit(1)).otherwise(F.col("rows") - F.col("scored"))
    return (joined.withColumn("copies", copies).where("copies > 0")
            .groupBy("season", "song", "name", "round").agg(F.sum("copies").alias("copies")))


def unvoted_songs(lg: League, k: int = TOP_K, vote_scope: str = "track") -> DataFrame:
    """Up to ``k`` submissions per season with no vote row carrying points.

    Rows repeat as :func:`unvoted_submissions` counts them.
    """
    # Only the first k rows of a season can be listed, so no row needs more than k copies.
    copies = F.least(F.col("copies"), F.lit(k)).cast("int")
    listed = unvoted_submissions(lg, vote_scope).withColumn("_i", F.explode(F.sequence(F.lit(1), copies)))
    ranked = top_rows(listed, ["season"], [F.asc_nulls_last("song"), F.asc_nulls_last("name"),
                                           F.asc_nulls_last("round")], k)
    return ranked.select("season", "rank", "song", "name", "round")


def competitor_names(lg: League) -> DataFrame:
    """Every roster row's season and display name, exactly as stored, in name order."""
    return (lg.competitors.select("season", "name")
            .orderBy(F.asc("season"), F.asc_nulls_last("name")))


# DuckDB statements stating what each report returns, over tables registered
# under their own names.
LEADERBOARD_SQL = """
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST,
       name ASC NULLS LAST) AS INTEGER) AS rank, name, points
FROM (SELECT c.season, c.name, CAST(sum(v.points) AS BIGINT) AS points
      FROM competitors c
      JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
      JOIN votes v ON v.season = s.season AND v.track_uri = s.track_uri
      GROUP BY c.season, c.name)
"""

LEADERBOARD_BY_ROUND_SQL = """
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST,
       name ASC NULLS LAST) AS INTEGER) AS rank, name, points
FROM (SELECT c.season, c.name, CAST(sum(v.points) AS BIGINT) AS points
      FROM competitors c
      JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
      JOIN votes v ON v.season = s.season AND v.round_id = s.round_id
                  AND v.track_uri = s.track_uri
      GROUP BY c.season, c.name)
"""

SONG_POPULARITY_SQL = """
SELECT season, rank, song, name, points FROM (
  SELECT season, song, name, points,
         CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST,
              song ASC) AS INTEGER) AS rank
  FROM (SELECT c.season, concat(s.artists, ' - ', s.title) AS song,
               string_agg(DISTINCT c.name, ', ' ORDER BY c.name) AS name,
               CAST(sum(v.points) AS BIGINT) AS points
        FROM competitors c
        JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
        JOIN votes v ON v.season = s.season AND v.track_uri = s.track_uri
        GROUP BY c.season, song))
WHERE rank <= 50
"""

SONG_UNPOPULARITY_SQL = """
SELECT season, rank, song, name, points FROM (
  SELECT season, song, name, points,
         CAST(row_number() OVER (PARTITION BY season ORDER BY points ASC NULLS LAST,
              song ASC, name ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT c.season, concat(s.artists, ' - ', s.title) AS song, c.name,
               CAST(sum(v.points) AS BIGINT) AS points
        FROM competitors c
        JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
        JOIN votes v ON v.season = s.season AND v.track_uri = s.track_uri
        GROUP BY c.season, song, c.name))
WHERE rank <= 50
"""

ARTIST_POPULARITY_SQL = """
SELECT season, rank, artist, picked FROM (
  SELECT season, artist, picked,
         CAST(row_number() OVER (PARTITION BY season ORDER BY picked DESC,
              artist ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT c.season, s.artists AS artist, count(s.artists) AS picked
        FROM competitors c
        JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
        GROUP BY c.season, s.artists))
WHERE rank <= 50
"""

ARTIST_UNPOPULARITY_SQL = """
SELECT season, rank, artist, picked FROM (
  SELECT season, artist, picked,
         CAST(row_number() OVER (PARTITION BY season ORDER BY picked ASC,
              artist ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT c.season, s.artists AS artist, count(s.artists) AS picked
        FROM competitors c
        JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
        GROUP BY c.season, s.artists))
WHERE rank <= 50
"""

UNVOTED_SONGS_SQL = """
SELECT season, rank, song, name, round FROM (
  SELECT s.season, concat(s.artists, ' - ', s.title) AS song, c.name, r.name AS round,
         CAST(row_number() OVER (PARTITION BY s.season ORDER BY song ASC NULLS LAST,
              c.name ASC NULLS LAST, r.name ASC NULLS LAST) AS INTEGER) AS rank
  FROM submissions s
  JOIN competitors c ON c.season = s.season AND c.competitor_id = s.submitter_id
  JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id
  LEFT JOIN votes v ON v.season = s.season AND v.track_uri = s.track_uri
  WHERE v.points IS NULL)
WHERE rank <= 50
"""

COMPETITOR_NAMES_SQL = """
SELECT season, name FROM competitors
"""
