"""Mixing sources to target weights by weighted sampling without replacement.

A source that is to give more words than it has is taken whole as often as
that goes; the rest of its target comes from a weighted sample. The sample is
the one of Efraimidis and Spirakis: every document draws an exponential key
divided by its quality weight, and the smallest keys are taken until the
target is met. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteleague.llm.frames import stored

WORD = r"[^\x20\x09-\x0D]+"
# Key ranges per source. Only running sums of ranges are ordered globally, so
# one source with a third of all documents is spread over this many groups.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight of a text from its mean word length: 1 for prose, down to 0.25."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(4, 10), 1.0).when(mean.between(3, 14), 0.5).otherwise(0.25)


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), total_share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """Words each source is to give: source, source_size, target.

    ``sizes`` has source and source_size, one row per source. Sources in code
    point order, null last, take the weights in turn and share ``total_share``
    times all words by weight. No target exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight until none is above.

    With sources ordered by the level at which they reach their cap
    (cap / weight), the final level follows from running sums, so no loop is
    needed: a source is full exactly if the level computed with all sources
    before it full still reaches its own.
    """
    everywhere = Window.partitionBy(F.lit(0))
    turn = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(turn) - 1) % len(weights) + 1)
    level = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "source")
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    onward = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(most_epochs))
              .withColumn("total", F.sum("source_size").over(everywhere) * float(total_share))
              .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("share", F.col("left") / F.sum("weight").over(onward))
              .withColumn("full", F.col("share") * F.col("weight") >= F.col("cap")))
    # The first source that is not full, in the window's order, sets the level of all that follow.
    open_share = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "source", "share"))
                       ).over(everywhere)["share"]
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
        F.col("weight") * open_share).alias("target"))


def waiting_time(key: Column, weight: Column, seed: int = 0) -> Column:
    """An exponential draw divided by the row's weight; the same for the same key and seed."""
    # 52 random bits, moved off zero, make a uniform draw from (0, 1).
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key.cast("string")), 12)
    heft = F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-6))
    return -F.log((bits + 0.5) / float(2**52)) / heft


def mix_sources(docs: DataFrame, size: str = "size", weight: str = "weight",
                source: str = "source", key: str = "doc_id", seed: int = 0,
                weights: Sequence[int] = (5, 2, 1), total_share: float = 1.5,
                most_epochs: float = 2.0) -> DataFrame:
    """Add source_size, target, epochs and taken to every row of ``docs``.

    ``epochs`` is how often the row is used and ``taken`` the words it gives:
    size times epochs. A source's taken words differ from its target by at
    most half of the document at the boundary. ``docs`` should be stored: it is read
    several times, and its rows' draws depend only on ``key`` and ``seed``.

    Rows of size 0 or null give nothing. A null, zero or negative weight counts
    as the smallest positive one. Repeated rows draw alike, so equal keys are
    ordered by size. An empty table gives an empty result.
    """
    # The row's own columns stay in one struct, so that their names can't clash with those below.
    row = {name: F.col("row")[name] for name in (size, weight, source, key)}
    waiting = waiting_time(row[key], row[weight], seed)
    # 1 - exp(-key) grows with the key and spreads keys evenly over the ranges.
    rows = (docs.select(F.struct("*").alias("row"))
            .select("row", row[source].alias("source"), row[key].alias("key"), waiting.alias("wait"),
                    F.coalesce(row[size], F.lit(0)).cast("long").alias("n"),
                    F.floor((1 - F.exp(-waiting)) * RANGES).cast("int").alias("range")))
    ranges = rows.groupBy("source", "range").agg(F.sum("n").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    goals = source_targets(sizes, weights, total_share, most_epochs).withColumnRenamed("source", "from")
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    starts = (ranges.withColumn("before", F.coalesce(F.sum("range_size").over(so_far), F.lit(0)))
              .join(goals, F.col("source").eqNullSafe(F.col("from")))
              .select("from", F.col("range").alias("of"), "range_size", "before", "source_size", "target",
                      whole.cast("long").alias("whole"))
              .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    placed = rows.join(starts, F.col("source").eqNullSafe(F.col("from")) & (F.col("range") == F.col("of")))
    # Ranges wholly inside or outside the sample need no order among their rows.
    boundary = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") > F.col("rest"))
    order = (Window.partitionBy("source", "range", F.when(boundary, 0).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(64)) + 1)).orderBy("wait", "n", "key"))
    before = F.col("before") + F.coalesce(
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middle = F.when(boundary, before + F.col("n") / 2).otherwise(F.col("before"))
    epochs = F.when(F.col("n") == 0, 0).otherwise(F.col("whole") + (middle < F.col("rest")).cast("long"))
    return (placed.withColumn("epochs", epochs.cast("long"))
            .select("row.*", "source_size", "target", "epochs", (F.col("epochs") * F.col("n")).alias("taken")))


def source_mix(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, source, size in words, source_size, target, epochs, taken."""
    measured = (docs.select("doc_id", "source", "text")
                .withColumn("size", word_count(F.col("text")))
                .withColumn("weight", prose_weight(F.col("text"), F.col("size"))).drop("text"))
    return mix_sources(stored(measured, "mix-sizes"), **options)


def mixed_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The rows of ``docs`` that the mix uses, repeated as often as it uses them.

    All columns stay as they are, whatever their names. A row's draw depends on
    its id and text, so the mix comes down to one longest waiting time per
    source, and the texts are neither copied nor shuffled.

    Rows with a null or empty text are never used. Repeated rows draw alike: all
    of them are used equally often. Null sources form a source of their own. An
    empty table gives an empty result.
    """
    size = word_count(F.col("text"))
    key, weight = F.xxhash64("doc_id", "text"), prose_weight(F.col("text"), size)
    rows = stored(docs.select(key.alias("key"), "source", size.alias("size"), weight.alias("weight")),
                  "mix-sizes")
    mixed = mix_sources(rows, key="key", seed=seed, **options)
    whole = F.floor(F.col("target") / F.col("source_size"))
    last = F.when(F.col("epochs") > whole, waiting_time(F.col("key"), F.col("weight"), seed))
    # Stored, so that Spark knows how small it is when it plans the join.
    limits = stored(mixed.where("source_size > 0").groupBy("source").agg(
        F.max(whole).cast("int").alias("whole"), F.max(last).alias("last")), "mix-limits")
    drawn = docs.select(F.struct("*").alias("row"), size.alias("size"), waiting_time(key, weight, seed).alias("wait"))
    again = (F.col("wait") <= F.col("last") * (1 + 1e-12)).cast("int")
    epochs = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(again, F.lit(0))).otherwise(0)
    return (drawn.join(limits, F.col("row")["source"].eqNullSafe(F.col("source")))
            .select("row", F.explode(F.array_repeat(F.lit(0), epochs))).select("row.*"))
