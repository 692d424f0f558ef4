"""A personal look back on a season for every competitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voteleague.operators.votes import BY_ROUND
from voteleague.plans.enrichment import ENRICHED_SQL_CTE
from voteleague.plans.genres import submission_genres
from voteleague.sources.league import League


def competitor_lookback(lg: League) -> DataFrame:
    """Best song, biggest fan, favourite competitor and most submitted genre per person and season.

    Votes match submissions by round; votes on one's own songs and votes without
    points are left out. Only sums and counts above 0 qualify, and ties go to the
    smaller text. A person without any keeps a row of NULLs.
    """
    given = (lg.votes.where("points is not null").select(*BY_ROUND, "voter_id", "points")
             .join(lg.submissions.groupBy(*BY_ROUND, "submitter_id").agg(F.count(F.lit(1)).alias("copies")),
                   list(BY_ROUND))
             .where("voter_id <> submitter_id")
             .withColumn("points", F.col("points") * F.col("copies")))
    songs = given.groupBy("season", "submitter_id", "track_uri", "round_id").agg(F.sum("points").alias("n"))
    pairs = given.groupBy("season", "submitter_id", "voter_id").agg(F.sum("points").alias("n"))
    genres = submission_genres(lg, "season", "submitter_id").groupBy("season", "submitter_id", "genre").agg(
        F.count(F.lit(1)).alias("n"))

    def candidates(df: DataFrame, kind: str, person: str, what: str, place: Column | None = None) -> DataFrame:
        place = F.lit(None).cast("string") if place is None else place
        return df.where("n > 0").select("season", F.col(person).alias("competitor_id"), F.lit(kind).alias("kind"),
                                        F.struct((-F.col("n")).alias("n"), F.col(what).alias("what"),
                                                 place.alias("place")).alias("candidate"))

    every = (candidates(songs, "best", "submitter_id", "track_uri", F.col("round_id"))
             .unionByName(candidates(pairs, "fan", "submitter_id", "voter_id"))
             .unionByName(candidates(pairs, "favourite", "voter_id", "submitter_id"))
             .unionByName(candidates(genres, "genre", "submitter_id", "genre")))
    # The smallest candidate has the highest number, then the smallest text.
    chosen = every.groupBy("season", "competitor_id").agg(*[
        F.min(F.when(F.col("kind") == kind, F.col("candidate"))).alias(kind)
        for kind in ("best", "fan", "favourite", "genre")])
    people = lg.competitors.select("season", "competitor_id").distinct()
    return people.join(chosen, ["season", "competitor_id"], "left").select(
        "season", "competitor_id", F.col("best.what").alias("best_track"), F.col("best.place").alias("best_round"),
        (-F.col("best.n")).alias("best_points"), F.col("fan.what").alias("fan"), (-F.col("fan.n")).alias("fan_points"),
        F.col("favourite.what").alias("favourite"), (-F.col("favourite.n")).alias("favourite_points"),
        F.col("genre.what").alias("genre"), (-F.col("genre.n")).alias("genre_count"))


COMPETITOR_LOOKBACK_SQL = f"""
WITH {ENRICHED_SQL_CTE},
given AS (
  SELECT s.season, s.submitter_id, s.track_uri, s.round_id, v.voter_id, v.points
  FROM submissions s JOIN votes v ON v.season = s.season AND v.round_id = s.round_id AND v.track_uri = s.track_uri
  WHERE v.points IS NOT NULL AND v.voter_id <> s.submitter_id),
best AS (
  SELECT season, submitter_id AS id, track_uri, round_id, sum(points) AS n FROM given
  GROUP BY season, submitter_id, track_uri, round_id HAVING sum(points) > 0
  QUALIFY row_number() OVER (PARTITION BY season, submitter_id ORDER BY n DESC, track_uri, round_id) = 1),
fans AS (
  SELECT season, submitter_id AS id, voter_id, sum(points) AS n FROM given
  GROUP BY season, submitter_id, voter_id HAVING sum(points) > 0
  QUALIFY row_number() OVER (PARTITION BY season, submitter_id ORDER BY n DESC, voter_id) = 1),
favourites AS (
  SELECT season, voter_id AS id, submitter_id, sum(points) AS n FROM given
  GROUP BY season, submitter_id, voter_id HAVING sum(points) > 0
  QUALIFY row_number() OVER (PARTITION BY season, voter_id ORDER BY n DESC, submitter_id) = 1),
occurrences AS (SELECT season, submitter_id AS id, unnest(artist_genres || track_tags) AS genre FROM enriched),
genres AS (
  SELECT season, id, genre, count(*) AS n FROM occurrences WHERE genre IS NOT NULL GROUP BY season, id, genre
  QUALIFY row_number() OVER (PARTITION BY season, id ORDER BY n DESC, genre) = 1),
people AS (SELECT DISTINCT season, competitor_id AS id FROM competitors)
SELECT p.season, p.id AS competitor_id, b.track_uri AS best_track, b.round_id AS best_round,
       CAST(b.n AS BIGINT) AS best_points, f.voter_id AS fan, CAST(f.n AS BIGINT) AS fan_points,
       a.submitter_id AS favourite, CAST(a.n AS BIGINT) AS favourite_points, g.genre, g.n AS genre_count
FROM people p LEFT JOIN best b USING (season, id) LEFT JOIN fans f USING (season, id)
LEFT JOIN favourites a USING (season, id) LEFT JOIN genres g USING (season, id)
"""
