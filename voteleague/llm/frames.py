"""Small helpers that several corpus jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voteleague.session import checkpoint_root, work_dir


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps start from the written rows, so a lost executor costs no
    recomputation from the source and random or task-numbered columns stay put.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
