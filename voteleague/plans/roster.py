"""Competitor reports: renamings, namesakes, per-season summaries and the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteleague.operators.votes import BY_ROUND, vote_totals
from voteleague.plans.outcomes import round_winners
from voteleague.sources.league import League


def competitor_name_variants(competitors: DataFrame) -> DataFrame:
    """Competitor ids whose display name differs between rows or seasons.

    Names compare exactly; ``trimmed_names`` counts the names left distinct
    after trimming white space and folding case.
    """
    name = F.col("name")
    trimmed = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    out = competitors.groupBy("competitor_id").agg(
        F.array_sort(F.collect_set(name)).alias("names"),
        F.countDistinct("season").alias("seasons"),
        F.countDistinct(trimmed).alias("trimmed_names"))
    return out.where(F.size("names") >= 2).select("competitor_id", "names", "seasons",
                                                  "trimmed_names")


def namesake_names(competitors: DataFrame) -> DataFrame:
    """Display names held by two or more competitor ids within one season."""
    out = (competitors.where(F.col("name").isNotNull())
           .groupBy("season", "name")
           .agg(F.array_sort(F.collect_set("competitor_id")).alias("ids")))
    return out.where(F.size("ids") >= 2).select("season", "name", "ids")


def _points_received(lg: League) -> DataFrame:
    """Points received per (season, submitter id), votes matched by round, one per submission row."""
    totals = vote_totals(lg.votes, BY_ROUND)
    return (lg.submissions.select(*BY_ROUND, "submitter_id").join(totals, list(BY_ROUND))
            .groupBy("season", F.col("submitter_id").alias("competitor_id"))
            .agg(F.sum("points").alias("points_received")))


def _submission_counts(lg: League) -> DataFrame:
    return (lg.submissions.groupBy("season", F.col("submitter_id").alias("competitor_id"))
            .agg(F.count(F.lit(1)).alias("submissions")))


def competitor_season_summary(lg: League) -> DataFrame:
    """One line per rostered competitor and season: activity, points and rounds won."""
    people = lg.competitors.select("season", "competitor_id").distinct()
    cast = (lg.votes.groupBy("season", F.col("voter_id").alias("competitor_id"))
            .agg(F.count(F.lit(1)).alias("votes_cast"), F.sum("points").alias("points_given")))
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
    owned = (lg.submissions.join(rounds, ["season", "round_id"])
             .select("season", "round", "track_uri",
                     F.col("submitter_id").alias("competitor_id")).distinct())
    won = (round_winners(lg).select("season", "round", "track_uri")
           .join(owned, ["season", "round", "track_uri"])
           .groupBy("season", "competitor_id").agg(F.count(F.lit(1)).alias("rounds_won")))
    keys = ["season", "competitor_id"]
    out = (people.join(_submission_counts(lg), keys, "left").join(cast, keys, "left")
           .join(_points_received(lg), keys, "left").join(won, keys, "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "season", "competitor_id",
        F.coalesce("submissions", zero).alias("submissions"),
        F.coalesce("votes_cast", zero).alias("votes_cast"),
        F.coalesce("points_given", zero).alias("points_given"),
        F.coalesce("points_received", zero).alias("points_received"),
        F.coalesce("rounds_won", zero).alias("rounds_won"))


def cross_season_competitor_history(lg: League) -> DataFrame:
    """Per competitor id, a season-by-season record of submissions and points received."""
    people = lg.competitors.groupBy("competitor_id", "season").agg(F.max("name").alias("name"))
    keys = ["season", "competitor_id"]
    out = (people.join(_submission_counts(lg), keys, "left")
           .join(_points_received(lg), keys, "left"))
    so_far = Window.partitionBy("competitor_id").orderBy("season")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "competitor_id", "season", "name",
        F.coalesce("submissions", zero).alias("submissions"),
        F.coalesce("points_received", zero).alias("points"),
        F.row_number().over(so_far).cast("bigint").alias("seasons_so_far"))


def season_names(competitors: DataFrame) -> DataFrame:
    """One row per (competitor id, season): the greatest non-NULL name of that season."""
    return competitors.groupBy("competitor_id", "season").agg(F.max("name").alias("name"))


def directory_from_seasons(per_season: DataFrame) -> DataFrame:
    """The competitor directory from per-season names: one row per id.

    ``name`` comes from the id's greatest season; ``seasons`` counts distinct seasons.
    """
    return per_season.groupBy("competitor_id").agg(
        F.max_by("name", "season").alias("name"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"))


def competitor_directory(competitors: DataFrame) -> DataFrame:
    """Merge per-season rosters into one row per competitor id."""
    return directory_from_seasons(season_names(competitors))


# DuckDB statements stating what each report returns.
COMPETITOR_NAME_VARIANTS_SQL = r"""
SELECT competitor_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names, count(DISTINCT season) AS seasons,
       count(DISTINCT lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))) AS trimmed_names
FROM competitors GROUP BY competitor_id HAVING count(DISTINCT name) >= 2
"""

NAMESAKE_NAMES_SQL = """
SELECT season, name, list_sort(list(DISTINCT competitor_id)) AS ids
FROM competitors WHERE name IS NOT NULL
GROUP BY season, name HAVING count(DISTINCT competitor_id) >= 2
"""

_RECEIVED_CTE = """
received AS (
  SELECT s.season, s.submitter_id AS competitor_id, CAST(sum(v.points) AS BIGINT) AS pts
  FROM submissions s
  JOIN votes v ON v.season = s.season AND v.round_id = s.round_id AND v.track_uri = s.track_uri
  GROUP BY ALL),
subs AS (SELECT season, submitter_id AS competitor_id, count(*) AS n FROM submissions GROUP BY ALL)
"""

COMPETITOR_SEASON_SUMMARY_SQL = f"""
WITH {_RECEIVED_CTE},
people AS (SELECT DISTINCT season, competitor_id FROM competitors),
cast_ AS (SELECT season, voter_id AS competitor_id, count(*) AS n, sum(points) AS pts
          FROM votes GROUP BY ALL),
rs AS (
  SELECT r.season, r.name AS round, concat(s.artists, ' - ', s.title) AS song, s.track_uri,
         sum(v.points) AS score
  FROM rounds r JOIN submissions s ON s.season = r.season AND s.round_id = r.round_id
  JOIN votes v ON v.season = s.season AND v.round_id = s.round_id AND v.track_uri = s.track_uri
  GROUP BY ALL),
winners AS (
  SELECT season, round, track_uri FROM (
    SELECT *, row_number() OVER (PARTITION BY season, round
                                 ORDER BY score DESC, track_uri, song) AS k
    FROM rs WHERE score IS NOT NULL) WHERE k = 1),
owned AS (
  SELECT DISTINCT s.season, r.name AS round, s.track_uri, s.submitter_id AS competitor_id
  FROM submissions s JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id),
won AS (
  SELECT o.season, o.competitor_id, count(*) AS n
  FROM winners w JOIN owned o ON o.season = w.season AND o.round = w.round
                             AND o.track_uri = w.track_uri
  GROUP BY ALL)
SELECT p.season, p.competitor_id, coalesce(subs.n, 0) AS submissions,
       coalesce(cast_.n, 0) AS votes_cast, CAST(coalesce(cast_.pts, 0) AS BIGINT) AS points_given,
       coalesce(received.pts, 0) AS points_received, coalesce(won.n, 0) AS rounds_won
FROM people p
LEFT JOIN subs USING (season, competitor_id)
LEFT JOIN cast_ USING (season, competitor_id)
LEFT JOIN received USING (season, competitor_id)
LEFT JOIN won USING (season, competitor_id)
"""

CROSS_SEASON_COMPETITOR_HISTORY_SQL = f"""
WITH {_RECEIVED_CTE},
people AS (SELECT competitor_id, season, max(name) AS name FROM competitors GROUP BY ALL)
SELECT p.competitor_id, p.season, p.name, coalesce(subs.n, 0) AS submissions,
       coalesce(received.pts, 0) AS points,
       row_number() OVER (PARTITION BY p.competitor_id ORDER BY p.season) AS seasons_so_far
FROM people p
LEFT JOIN subs USING (season, competitor_id)
LEFT JOIN received USING (season, competitor_id)
"""

COMPETITOR_DIRECTORY_SQL = """
WITH per_season AS (SELECT competitor_id, season, max(name) AS name FROM competitors GROUP BY ALL)
SELECT competitor_id, arg_max_null(name, season) AS name, min(season) AS first_season,
       max(season) AS last_season, count(*) AS seasons
FROM per_season GROUP BY competitor_id
"""
