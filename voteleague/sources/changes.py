"""What a fresh export adds to the one before it, and what it removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.sources.league import table_path


def row_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows of ``newer``'s columns with ``change`` and ``copies``.

    Rows are compared whole, NULL equal to NULL. Of m older and n newer copies
    of a row the smaller number is unchanged, and the rest added or removed. An
    unchanged row keeps only its season, which is enough to count it.

    Copies are counted in the tasks that read them, so both exports go through
    one shuffle, and a row repeated very often sends on one count per task.
    """
    names = newer.columns
    both = (older.select(*names, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
            .unionAll(newer.select(*names, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    counted = both.groupBy(*names).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    gained = F.col("_new") - F.col("_old")
    parts = F.array(F.struct(F.lit("unchanged").alias("change"), F.least("_old", "_new").alias("copies")),
                    F.struct(F.when(gained > 0, "added").otherwise("removed").alias("change"),
                             F.abs(gained).alias("copies")))
    found = counted.select(*names, F.inline(parts)).where("copies > 0")
    return found.select("change", "copies", *[
        F.col(c) if c == "season" else F.when(F.col("change") != "unchanged", F.col(c)).alias(c) for c in names])


def export_changes(older: dict[str, DataFrame], newer: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write what changed in every table; return counts per table and season.

    ``<out_root>/<table>.parquet`` gets the added and the removed rows, each
    with its number of ``copies``, in a folder for each ``change``. The result
    has table_name, season, added, removed and unchanged.
    """
    spark = next(iter(newer.values())).sparkSession
    counts = []
    for name, rows in newer.items():
        path = table_path(out_root, name)
        changes = row_changes(older[name], rows)
        changes.write.partitionBy("change").parquet(path)
        stored = spark.read.schema(changes.schema).parquet(path)
        counts.append(stored.groupBy("season").agg(*[
            F.coalesce(F.sum(F.when(F.col("change") == kind, F.col("copies"))), F.lit(0)).alias(kind)
            for kind in ("added", "removed", "unchanged")]).select(F.lit(name).alias("table_name"), "*"))
    total = counts[0]
    for part in counts[1:]:
        total = total.unionAll(part)
    return total
