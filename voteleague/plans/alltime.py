"""All-time rankings from stored sums per season, which merge into any total."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voteleague.functions import song_label
from voteleague.operators.ranking import number_rows_spread
from voteleague.operators.votes import BY_TRACK, vote_totals
from voteleague.sources.league import League, season_filter

# Each refresh has a folder of its own. A row without a kind and an item only says
# that the refresh replaced its season.
SUMS = "kind string, item string, points bigint, season int, refresh int"


def season_sums(lg: League) -> DataFrame:
    """Points received per season by every competitor id and every song.

    Votes match submissions by track in any round, and submitters must be on
    the season's roster. ``points`` is NULL where no vote had any.
    """
    roster = lg.competitors.select("season", F.col("competitor_id").alias("submitter_id"))
    songs = lg.submissions.select(*BY_TRACK, "submitter_id", song_label(sep=" - ").alias("song"))
    kinds = F.array(F.struct(F.lit("competitor").alias("kind"), F.col("submitter_id").alias("item")),
                    F.struct(F.lit("song").alias("kind"), F.col("song").alias("item")))
    return (songs.join(roster, ["season", "submitter_id"]).join(vote_totals(lg.votes, BY_TRACK), list(BY_TRACK))
            .select("season", "points", F.inline(kinds))
            .groupBy("season", "kind", "item").agg(F.sum("points").alias("points"))
            .select("kind", "item", "points", "season"))


def refresh_season_sums(lg: League, path: str, seasons: Iterable[int] | Column | None = None) -> None:
    """Work out the sums of the given seasons, or of all, and replace those stored for them at ``path``.

    The sums of all other seasons stay as they are, and neither those nor the
    seasons' votes are read. The new sums go to a few files beside the old ones,
    which count no longer for the seasons replaced but stay on disk.
    """
    chosen = F.lit(True) if seasons is None else season_filter(seasons)
    part = lg if seasons is None else lg.of_seasons(chosen)
    stored = _stored(lg.votes.sparkSession, path)
    refresh = (stored.agg(F.max("refresh")).first()[0] or 0) + 1
    replaced = stored.where(chosen).select("season").distinct()
    # Only what a refresh that stopped halfway has left is overwritten.
    (season_sums(part).unionByName(replaced, allowMissingColumns=True)
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/refresh={refresh}"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SUMS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMS)


def stored_sums(spark: SparkSession, path: str) -> DataFrame:
    """Every season's sums from the last refresh that replaced it."""
    stored = _stored(spark, path)
    last = stored.groupBy("season").agg(F.max("refresh").alias("refresh"))
    return stored.where(F.col("kind").isNotNull()).join(last, ["season", "refresh"]).drop("refresh")


def all_time_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Competitors and songs ranked by their points over all seasons stored at ``path``.

    Only the stored sums are read, one row per season and item. Ties go to the
    smaller item, and items without points come last.
    """
    totals = (stored_sums(spark, path).groupBy("kind", "item")
              .agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("seasons")))
    ranked = number_rows_spread(totals, ["kind"], [F.desc_nulls_last("points"), F.asc("item")])
    return ranked.select("kind", "rank", "item", "points", "seasons")
