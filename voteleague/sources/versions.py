"""League tables that change all at once and keep their earlier versions.

Every load writes its seasons to a folder of its own. A version is a small
table that says in which load's folder each season of each table lies. It is
written last, in one commit, and readers start from the newest one: they see
the old version of all four tables or the new one, and a load that stops
halfway leaves only files that no version names. Restoring a version writes
its list again under a new number; no data is copied.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteleague.sources.league import League, table_path
from voteleague.sources.schemas import EXPORT_TABLES
from voteleague.sources.store import write_together

PLACES = "table_name string, season int, load string, version int"


class VersionedLeague:
    """The four export tables under ``root``; one load or restore at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def places(self) -> DataFrame:
        """The load that each version reads each season of each table from."""
        try:
            return self.spark.read.schema(PLACES).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], PLACES)

    def latest(self) -> int:
        """The newest version's number, 0 before the first load."""
        return self.places().agg(F.max("version")).first()[0] or 0

    def _publish(self, places: DataFrame) -> int:
        """Make ``places`` the newest version.

        It is one file, which appears in its folder at once when it is committed.
        """
        version = self.latest() + 1
        (places.select("table_name", "season", "load", F.lit(version).alias("version"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/versions"))
        return version

    def load(self, tables: dict[str, DataFrame]) -> int:
        """Replace every season that any of ``tables`` names, in all four tables; returns the version.

        A season without rows in one of the tables has none left there.
        """
        load = uuid.uuid4().hex
        folder = f"{self.root}/loads/{load}"

        def write(name: str) -> DataFrame:
            rows = tables[name].select(*EXPORT_TABLES[name].fieldNames())
            # Versions say where a season lies, so it needs no folder of its own.
            write_together(rows, table_path(folder, name))
            stored = self.spark.read.schema(rows.schema).parquet(table_path(folder, name))
            return stored.select(F.lit(name).alias("table_name"), "season").distinct()

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            written = reduce(DataFrame.unionAll, list(pool.map(write, tables)))
        kept = (self.places().where(F.col("version") == self.latest())
                .join(written.select("season").distinct(), "season", "left_anti"))
        return self._publish(kept.select("table_name", "season", "load").unionAll(
            written.select("table_name", "season", F.lit(load))))

    def restore(self, version: int) -> int:
        """Make an earlier version the newest one again, under a new number."""
        return self._publish(self._of(version))

    def _of(self, version: int) -> DataFrame:
        places = self.places().where(F.col("version") == version)
        if places.isEmpty():
            raise ValueError(f"there is no version {version}")
        return places

    def read(self, version: int | None = None) -> League:
        """The league as of a version, by default the newest.

        All four tables are fixed here; later loads don't change what they read.
        """
        places = self._of(self.latest() if version is None else version)
        loads: dict[str, dict[str, list[int]]] = {name: {} for name in EXPORT_TABLES}
        for r in places.groupBy("table_name", "load").agg(F.collect_set("season").alias("seasons")).collect():
            loads[r.table_name][r.load] = r.seasons
        return League.of(**{name: self._table(name, loads[name]) for name in EXPORT_TABLES})

    def _table(self, name: str, loads: dict[str, list[int]]) -> DataFrame:
        """One table from its loads, each read for the seasons it still provides."""
        schema = EXPORT_TABLES[name]
        parts = [self.spark.read.schema(schema).parquet(table_path(f"{self.root}/loads/{load}", name))
                 .where(F.col("season").isin(seasons)).select(*schema.fieldNames())
                 for load, seasons in sorted(loads.items())]
        return reduce(DataFrame.unionAll, parts, self.spark.createDataFrame([], schema))

    def history(self) -> DataFrame:
        """Rows, last time and points of every table and season in every version."""
        parts = []
        for name, schema in EXPORT_TABLES.items():
            fields = schema.fieldNames()
            created = F.max("created") if "created" in fields else F.lit(None).cast("timestamp")
            points = F.sum("points") if "points" in fields else F.lit(None).cast("bigint")
            mine = self.places().where(F.col("table_name") == name)
            loads = [r.load for r in mine.select("load").distinct().collect()]
            # Each load is summed up once, for all versions that hold it.
            sums = [self.spark.read.schema(schema).parquet(table_path(f"{self.root}/loads/{load}", name))
                    .groupBy("season").agg(F.count(F.lit(1)).alias("rows"), created.alias("last_created"),
                                           points.alias("points")).withColumn("load", F.lit(load)) for load in loads]
            if sums:
                parts.append(mine.join(reduce(DataFrame.unionAll, sums), ["season", "load"])
                             .select("version", "table_name", "season", "rows", "last_created", "points"))
        return reduce(DataFrame.unionAll, parts)
