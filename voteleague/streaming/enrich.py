"""Enriching submissions as they arrive and appending them to the enriched table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from voteleague.plans.enrichment import TAGS_KEPT, track_facts
from voteleague.sources.league import League, read_table
from voteleague.sources.store import by_season, season_pieces
from voteleague.streaming.sources import stream_table


def start_submission_enrichment(spark: SparkSession, source_root: str, lg: League, out: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Stream submissions through the lookups into ``out``, partitioned by season.

    Artist genres and length come from the track lookups. An arriving
    submission's tags come from its own (artists, title) pair: the other
    submissions of its track may not have arrived yet, so the batch rule of
    choosing one pair per track does not apply here. Each batch is clustered by
    season before it is written, so a season gets few files from it.
    """
    pieces = season_pieces(read_table(spark, source_root, "submissions"))
    subs = stream_table(spark, source_root, "submissions", max_files_per_trigger)
    facts = track_facts(lg.tracks, lg.artists)
    per_pair = lg.tags.groupBy("artists", "title").agg(
        F.max_by("tags", F.array_join("tags", ",")).alias("tags"))
    tags = per_pair.select("artists", "title", F.transform(
        F.slice("tags", 1, TAGS_KEPT), lambda t: F.lower(t)).alias("track_tags"))
    enriched = (subs.join(facts, ["track_uri"], "left")
                .join(tags, ["artists", "title"], "left")
                .select(*subs.columns, "artist_genres", "track_tags", "track_length_seconds"))
    writer = (by_season(enriched, pieces).writeStream.outputMode("append").format("parquet")
              .partitionBy("season").option("path", out)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
