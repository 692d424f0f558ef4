"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.session import work_dir


def _written(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node.

    A node whose only edges lead to itself is left out. Rounds of two steps turn
    every component into a star around its smallest node: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours and
    itself. Minima combine before the shuffle and the edges go through ordinary
    joins, so no task gathers a node's neighbours. The number of rounds grows
    with the logarithm of a component's size. Each round is written out, which
    also lets it survive lost executors.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                            F.least("a", "b").alias("b")).distinct()

    stars = _written(tidy(edges.select("a", "b")))
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(both.join(smallest(both), "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("low").alias("b")))
        lows = smallest(large)
        small = tidy(large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(lows.select("a", F.col("low").alias("b"))))
        stars = _written(small)
        # Done when every edge leads straight to a node that has no smaller neighbour.
        if stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and \
                stars.groupBy("a").count().where("count > 1").isEmpty():
            break
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
