"""The stored competitor directory: one row per competitor id, merged per loaded season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteleague.plans.roster import directory_from_seasons, season_names
from voteleague.session import checkpoint_root
from voteleague.sources.store import replace_seasons, write_table

SEASON_NAMES = "competitor_seasons.parquet"


def _season_names_path(root: str) -> str:
    return f"{root.rstrip('/')}/{SEASON_NAMES}"


def _write_season_names(competitors: DataFrame, root: str) -> None:
    replace_seasons(season_names(competitors), _season_names_path(root))


def write_directory(spark: SparkSession, competitors: DataFrame, root: str,
                    directory_path: str) -> DataFrame:
    """Store per-season names and the directory built from them; return the directory."""
    _write_season_names(competitors, root)
    per_season = spark.read.parquet(_season_names_path(root))
    write_table(directory_from_seasons(per_season), directory_path)
    return spark.read.parquet(directory_path)


def merge_directory(spark: SparkSession, loaded: DataFrame, root: str, current_path: str,
                    new_path: str) -> DataFrame:
    """Merge the roster rows of newly loaded seasons into the directory.

    The loaded seasons replace their per-season names. Only ids on the new or
    the replaced rosters are recomputed, so someone who left their only season
    leaves the directory; every other row is carried over as it is. The merged
    directory is written to ``new_path``.
    """
    checkpoint_root(spark)
    replaced = (spark.read.parquet(_season_names_path(root))
                .join(loaded.select("season").distinct(), ["season"], "left_semi"))
    # Written down before the rosters it is read from are replaced.
    ids = (replaced.select("competitor_id").union(loaded.select("competitor_id"))
           .distinct().checkpoint())
    _write_season_names(loaded, root)
    per_season = spark.read.parquet(_season_names_path(root))
    fresh = directory_from_seasons(per_season.join(ids, ["competitor_id"], "left_semi"))
    current = spark.read.parquet(current_path)
    merged = current.join(ids, ["competitor_id"], "left_anti").unionByName(fresh)
    write_table(merged, new_path)
    return spark.read.parquet(new_path).select(
        "competitor_id", "name", F.col("first_season").cast("int"),
        F.col("last_season").cast("int"), "seasons")
