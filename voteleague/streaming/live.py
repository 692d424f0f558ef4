"""Live vote totals kept by a streaming aggregation, and the reports read from them.

The stream keeps one running total per key in its state store. Every
micro-batch writes the keys it changed to ``<table>/batch=<id>``; a rerun of
the batch replaces that folder, and readers take each key's row from its
latest batch, so the table is exactly-once. Reports join these totals with
the stored submissions when read, so the state holds per-track totals only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteleague.functions import song_label, utc_day
from voteleague.operators.votes import BY_ROUND, BY_TRACK, roster
from voteleague.sources.league import League
from voteleague.streaming.sources import stream_table

# What a micro-batch adds to a day's counts; ``latest`` is its newest vote of that day.
DAY_COUNTS = "season int, day date, votes bigint, points bigint, latest timestamp, batch bigint"


def _write_changed(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{table.rstrip('/')}/batch={batch_id:012d}"))
    return write


def start_vote_totals(spark: SparkSession, source_root: str, keys: Sequence[str], table: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Stream the votes under ``source_root`` into running totals per ``keys``."""
    votes = stream_table(spark, source_root, "votes", max_files_per_trigger)
    totals = votes.groupBy(*keys).agg(
        F.sum("points").alias("points"), F.count("points").alias("scored"),
        F.count(F.lit(1)).alias("rows"))
    writer = (totals.writeStream.outputMode("update").foreachBatch(_write_changed(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_vote_totals(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest total of every key."""
    rows = spark.read.parquet(table)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct("points", "scored", "rows"), "batch").alias("_t"))
    return latest.select(*keys, "_t.*")


def live_round_scores(spark: SparkSession, table: str, lg: League) -> DataFrame:
    """Round scores from the live per-(season, round, track) totals."""
    totals = read_vote_totals(spark, table, BY_ROUND)
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
    subs = lg.submissions.select(*BY_ROUND, song_label().alias("song"))
    joined = rounds.join(subs, ["season", "round_id"]).join(totals, list(BY_ROUND))
    return (joined.groupBy("season", "round", "song", "track_uri")
            .agg(F.sum("points").alias("score")))


def live_leaderboard(spark: SparkSession, table: str, lg: League) -> DataFrame:
    """Points received per competitor name from the live per-(season, track) totals."""
    totals = read_vote_totals(spark, table, BY_TRACK)
    subs = lg.submissions.select(*BY_TRACK, "submitter_id")
    joined = (roster(lg.competitors, "submitter_id").join(subs, ["season", "submitter_id"])
              .join(totals, list(BY_TRACK)))
    return joined.groupBy("season", "name").agg(F.sum("points").alias("points"))


def _write_day_counts(table: str, late_limit: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        votes = batch.where(F.col("created").isNotNull())
        if batch_id > 0:
            latest = (spark.read.schema(DAY_COUNTS).parquet(table)
                      .where(F.col("batch") < F.lit(batch_id))
                      .groupBy("season").agg(F.max("latest").alias("_latest")))
            same = votes["season"].eqNullSafe(latest["season"])
            votes = votes.join(latest, same, "left").drop(latest["season"])
            oldest = F.col("_latest") - F.expr(f"INTERVAL {late_limit}")
            votes = votes.where(F.col("_latest").isNull() | (F.col("created") >= oldest))
        (votes.groupBy("season", utc_day("created").alias("day"))
         .agg(F.count(F.lit(1)).alias("votes"), F.sum("points").cast("bigint").alias("points"),
              F.max("created").alias("latest"))
         .write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}"))
    return write


def start_daily_vote_counts(spark: SparkSession, source_root: str, table: str, checkpoint: str,
                            late_limit: str = "14 days",
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Count arriving votes per season and UTC day, dropping very late ones.

    Each season has its own watermark: a vote is dropped when it is more than
    ``late_limit`` older than the latest vote that earlier micro-batches brought
    for the same season. Leagues that ran years apart can so arrive in any
    order. Votes without a time are not counted. Every micro-batch writes its
    own counts to ``<table>/batch=<id>``, which a rerun of it replaces.
    """
    votes = stream_table(spark, source_root, "votes", max_files_per_trigger)
    writer = (votes.writeStream.foreachBatch(_write_day_counts(table, late_limit))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_vote_counts(spark: SparkSession, table: str) -> DataFrame:
    """Vote rows and points per season and day, over all micro-batches so far."""
    return (spark.read.schema(DAY_COUNTS).parquet(table).groupBy("season", "day")
            .agg(F.sum("votes").alias("votes"),
                 F.coalesce(F.sum("points"), F.lit(0)).alias("points")))


# DuckDB statement stating the live leaderboard once the whole stream arrived.
STREAM_LIVE_LEADERBOARD_SQL = """
SELECT c.season, c.name, CAST(sum(v.points) AS BIGINT) AS points
FROM competitors c
JOIN submissions s ON s.season = c.season AND s.submitter_id = c.competitor_id
JOIN votes v ON v.season = s.season AND v.track_uri = s.track_uri
GROUP BY c.season, c.name
"""
