"""Numbering rows within groups, top-k and one best row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteleague.session import written_once


def number_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add 1.. within each group in the given order; ties get distinct numbers.

    A plain window: each group is numbered by one task, so use it where a
    group is bounded (a voter pair, the rounds of one season).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def top_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
             k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    The filter on the row number lets Spark keep only k rows per group in
    every task before the shuffle, so a huge group costs k rows of transfer.
    """
    return number_rows(df, partition_by, order_by, name).where(F.col(name) <= F.lit(k))


def number_rows_spread(df: DataFrame, partition_by: Sequence[str],
                       order_by: Sequence[Column], name: str = "rank",
                       num_partitions: int | None = None) -> DataFrame:
    """Like :func:`number_rows`, but a single group may span many tasks.

    Rows are range-partitioned and sorted on the group and order keys, so a
    group occupies consecutive partitions. Each row's number is its offset in
    its partition plus the rows the group holds in earlier partitions; those
    counts form a small table of one row per (partition, group). No task ever
    sees more than one partition, however large a group is.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_by]
    # The partition bounds come from a sample whose outcome depends on the
    # order rows arrive in, so the numbered rows are written once to the
    # shared checkpoint folder; the counts and the final numbers then read
    # the same rows, and a lost executor recomputes nothing from scratch.
    ranged = (df.repartitionByRange(n, *keys, *order_by)
              .sortWithinPartitions(*keys, *order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    ranged = written_once(ranged, "numbered")
    starts = (ranged.groupBy("_part", *partition_by)
              .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = (Window.partitionBy(*partition_by).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    starts = starts.select(F.col("_part").alias("_p"),
                           *[F.col(c).alias(f"_k_{c}") for c in partition_by],
                           "_first", "_before")
    cond = F.col("_part") == F.col("_p")
    for c in partition_by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    out = ranged.join(starts, cond)
    number = (F.col("_seq") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int")
    return out.withColumn(name, number).drop("_part", "_seq", "_p", "_first", "_before",
                                             *[f"_k_{c}" for c in partition_by])


def best_row(df: DataFrame, group_by: Sequence[str], order_key: Sequence[Column],
             payload: Sequence[str]) -> DataFrame:
    """One row per group: the payload of the row whose key sorts first.

    ``order_key`` lists ascending sort expressions (negate a number for a
    descending order). It is an aggregate, so partial aggregation keeps a hot
    group cheap. Rows with a NULL key field should be dropped beforehand.
    """
    key = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(order_key)])
    best = F.min_by(F.struct(*payload), key).alias("_best")
    return df.groupBy(*group_by).agg(best).select(*group_by, *[f"_best.{c}" for c in payload])
