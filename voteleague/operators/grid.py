"""Zero-filled grids over two axes within a season, and column scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more cells than this is cut into pieces of about so many.
CELLS_PER_PIECE = 1 << 16
# A long column axis is cut into lists of about so many members.
MEMBERS_PER_LIST = 1 << 10


def heavy_keys(rows: DataFrame, cols: DataFrame, on: Sequence[str],
               cells: int = CELLS_PER_PIECE) -> DataFrame:
    """The keys whose grid has more than ``cells`` cells, with their number of ``_pieces``."""
    sizes = (rows.groupBy(*on).agg(F.count(F.lit(1)).cast("double").alias("_rows"))
             .join(cols.groupBy(*on).agg(F.count(F.lit(1)).alias("_cols")), list(on)))
    pieces = F.least(F.ceil(F.col("_rows") * F.col("_cols") / cells), F.col("_rows"))
    return sizes.select(*on, pieces.cast("int").alias("_pieces")).where("_pieces > 1")


def axis_pairs(rows: DataFrame, cols: DataFrame, on: Sequence[str] = ("season",),
               cells: int = CELLS_PER_PIECE) -> DataFrame:
    """Every row-axis member with every column-axis member sharing the ``on`` keys.

    The pairs are the grid's cells, so this is an equi-join on ``on`` whose
    output is the grid itself. Both axes are counted per key first. A heavy
    key's row axis is cut into pieces by hash, and its column axis copied once
    per piece, so the number of tasks for a key follows its size; all other
    keys are joined as they are.
    """
    row_cols = [c for c in rows.columns if c not in on]
    heavy = heavy_keys(rows, cols, on, cells)
    piece = F.coalesce(F.pmod(F.xxhash64(*row_cols), F.col("_pieces")), F.lit(0))
    pieces = F.sequence(F.lit(0), F.coalesce(F.col("_pieces"), F.lit(1)) - 1)
    cut_rows = rows.join(heavy, list(on), "left").withColumn("_piece", piece.cast("int")).drop("_pieces")
    copied = cols.join(heavy, list(on), "left").withColumn("_piece", F.explode(pieces)).drop("_pieces")
    return cut_rows.join(copied, [*on, "_piece"]).drop("_piece")


def zero_filled(cells: DataFrame, rows: DataFrame, cols: DataFrame, value: str,
                on: Sequence[str] = ("season",)) -> DataFrame:
    """The full grid of ``rows`` x ``cols`` with ``value`` from ``cells`` or 0.

    Both axes hold each member once, and every cell's members; the column axis
    has one column besides ``on``. The grid itself is never shuffled: the column
    axis travels as lists, and each row member turns what it has no cell for into
    zeros in the task that holds it.
    """
    row_keys = [c for c in rows.columns if c not in on]
    (member,) = (c for c in cols.columns if c not in on)
    keys = [*on, *row_keys, member]
    filled = cells.select(*keys, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)).dropna(subset=keys)
    taken = filled.groupBy(*on, *row_keys).agg(F.collect_list(member).alias("_taken"))
    sizes = cols.groupBy(*on).agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_LIST).alias("_lists"))
    lists = (cols.join(sizes, list(on)).groupBy(*on, F.pmod(F.xxhash64(member), F.col("_lists")).alias("_list"))
             .agg(F.collect_list(member).alias("_members")).drop("_list"))
    pairs = axis_pairs(rows.join(taken, [*on, *row_keys], "left"), lists, on, CELLS_PER_PIECE // MEMBERS_PER_LIST)
    empty = F.when(F.col("_taken").isNull(), F.col("_members")).otherwise(F.array_except("_members", "_taken"))
    zeros = pairs.select(*on, *row_keys, F.explode(empty).alias(member)).withColumn(value, F.lit(0).cast("bigint"))
    return filled.unionByName(zeros)


def min_max_scaled(df: DataFrame, within: Sequence[str], value: str, name: str) -> DataFrame:
    """``(x - min) / (max - min)`` within each group, or ``x`` where the group is constant."""
    stats = df.groupBy(*within).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    out = df.join(stats, list(within))
    x = F.col(value).cast("double")
    scaled = F.when(F.col("_hi") > F.col("_lo"),
                    (x - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(x)
    return out.withColumn(name, scaled).drop("_lo", "_hi")
