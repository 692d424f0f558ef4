"""Votes reduced to one row per key before they meet other tables.

Votes are the largest table. Every report that sums or counts vote rows per
submission first reduces them to one row per join key with partial
aggregation; the join then multiplies those few rows, never the raw votes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BY_TRACK = ("season", "track_uri")
BY_ROUND = ("season", "round_id", "track_uri")


def vote_totals(votes: DataFrame, keys: Sequence[str] = BY_TRACK,
                where: Column | None = None) -> DataFrame:
    """Per key: ``points`` (sum, NULL if all NULL), ``scored`` (non-NULL points)
    and ``rows`` (vote rows).

    ``votes`` may itself be such totals over more keys; they are then added up."""
    if where is not None:
        votes = votes.where(where)
    if "scored" in votes.columns:
        return votes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("points", "scored", "rows")])
    return votes.groupBy(*keys).agg(
        F.sum("points").alias("points"),
        F.count("points").alias("scored"),
        F.count(F.lit(1)).alias("rows"),
    )


def scope_keys(vote_scope: str) -> tuple[str, ...]:
    """Join keys of votes to submissions: by ``track`` alone or by ``round``."""
    if vote_scope == "track":
        return BY_TRACK
    if vote_scope == "round":
        return BY_ROUND
    raise ValueError(f"vote_scope must be 'track' or 'round', not {vote_scope!r}")


def roster(competitors: DataFrame, id_as: str, name_as: str = "name") -> DataFrame:
    """Competitor rows renamed for a join by id; repeated rows are kept so they multiply."""
    return competitors.select("season", F.col("competitor_id").alias(id_as),
                              F.col("name").alias(name_as))


def roster_names(competitors: DataFrame) -> DataFrame:
    """The distinct non-NULL names of each season's roster."""
    return competitors.where(F.col("name").isNotNull()).select("season", "name").distinct()
