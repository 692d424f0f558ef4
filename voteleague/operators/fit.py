"""Ordinary least-squares lines per group, from grouped sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_fit(points: DataFrame, group_by: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: ``n, avgx, avgy, sxx, syy, sxy, slope, intercept, s2``.

    Rows with a NULL x or y are ignored. ``slope`` and ``intercept`` are NULL
    when n < 2 or every x is equal; ``s2`` (residual variance) is NULL when
    n < 3 or every x is equal.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    stats = points.where(xs.isNotNull() & ys.isNotNull()).groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xs).alias("avgx"),
        F.avg(ys).alias("avgy"),
        F.regr_sxx(ys, xs).alias("sxx"),
        F.regr_syy(ys, xs).alias("syy"),
        F.regr_sxy(ys, xs).alias("sxy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    stats = stats.withColumn("slope", slope)
    stats = stats.withColumn("intercept",
                             F.when(ok, F.col("avgy") - F.col("slope") * F.col("avgx")))
    resid = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    stats = stats.withColumn("s2", F.when(ok & (F.col("n") >= 3), resid / (F.col("n") - 2)))
    return stats


def fitted_with_error(df: DataFrame, x: str) -> DataFrame:
    """Add ``fitted`` and its standard error ``fit_se`` to rows joined with :func:`line_fit`."""
    xs = F.col(x).cast("double")
    df = df.withColumn("fitted", F.col("intercept") + F.col("slope") * xs)
    # s2 is NULL whenever sxx is 0, so the guard keeps the division from running.
    se = F.sqrt(F.col("s2") * (F.lit(1.0) / F.col("n")
                               + (xs - F.col("avgx")) * (xs - F.col("avgx")) / F.col("sxx")))
    return df.withColumn("fit_se", F.when(F.col("s2").isNotNull(), se))
