"""Finding passages of benchmark items in documents by winnowed fingerprints.

A passage is a window of some words of an item. Of all short word groups in a
window only the smallest hash is kept, its fingerprint, so neighbouring
windows mostly share one. Documents are winnowed alike: whatever window they
share with an item has the same fingerprint, and none is missed. Where a
fingerprint meets one of the benchmark's, the hit is extended to the whole
window, and overlapping windows grow together into spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteleague.llm.frames import stored
from voteleague.llm.textbytes import LOWER, PrefixHash, split_words, text_chunks, word_hashes

# Words are runs of digits, letters and whatever is not ASCII.
BREAKS = np.ones(256, dtype=bool)
BREAKS[[*b"0123456789", *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

# Documents leave fingerprints aside whose first bits no benchmark fingerprint
# has. The table of these bits takes 2 MB, however large the benchmark is.
SEEN_BITS = 24

FOUND = pa.struct([("mark", pa.int64()), ("window", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])
FOUND_TYPE = "array<struct<mark:bigint,window:bigint,start:int,size:int>>"


def winnow(words: PrefixHash, size: int, group: int) -> np.ndarray:
    """The fingerprint of every window of ``size`` words: its smallest hash of ``group`` words."""
    group = min(group, size)
    at = np.arange(len(words.sums) - group)
    hashes = words.of(at, at + group)
    count = len(hashes) - (size - group)
    return np.minimum.reduce([hashes[i:i + count] for i in range(size - group + 1)])


def _windows(data: np.ndarray, offsets: np.ndarray, sizes: Sequence[int], group: int,
             seen: np.ndarray | None) -> tuple[np.ndarray, pa.ListArray]:
    """For each text its number of words, and its windows whose fingerprint is among those seen."""
    data = LOWER[data]
    starts, ends, bounds = split_words(data, offsets, BREAKS)
    words = PrefixHash(word_hashes(data, starts, ends))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = []
    for size in sizes:
        if len(starts) < size:
            continue
        marks = winnow(words, size, group)
        inside = text[:len(marks)] == text[size - 1:]
        if seen is not None:
            inside &= seen[marks >> np.uint64(64 - SEEN_BITS)]
        at = np.flatnonzero(inside)
        found.append((text[at], marks[at].view(np.int64), words.of(at, at + size).view(np.int64),
                      at - bounds[text[at]], np.full(len(at), size)))
    owner, *fields = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 5
    order = np.argsort(owner, kind="stable")
    struct = pa.StructArray.from_arrays(
        [pa.array(f[order], FOUND[i].type) for i, f in enumerate(fields)], fields=list(FOUND))
    cuts = np.searchsorted(owner[order], np.arange(len(bounds)))
    return np.diff(bounds), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), struct)


def with_windows(rows: DataFrame, sizes: Sequence[int], group: int, seen: np.ndarray | None = None) -> DataFrame:
    """(key, name, n_words, windows) for rows of (key, name, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if seen is None else np.unpackbits(seen, bitorder="little").view(bool)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                n_words, windows = _windows(data, offsets, sizes, group, bits)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("name"), pa.array(n_words, pa.int64()), windows],
                    ["key", "name", "n_words", "windows"])

    kind = rows.schema["name"].dataType.simpleString()
    return rows.mapInArrow(run, f"key bigint, name {kind}, n_words bigint, windows {FOUND_TYPE}")


def _numbered(rows: DataFrame, name: str, text: str) -> DataFrame:
    return rows.select(F.monotonically_increasing_id().alias("key"), F.col(name).alias("name"),
                       F.col(text).alias("text"))


def _seen(windows: DataFrame) -> np.ndarray:
    """The first bits of all fingerprints as a table of 2 ** SEEN_BITS bits."""
    first = F.shiftrightunsigned("mark", 64 - SEEN_BITS)
    rows = (windows.groupBy(F.floor(first / 64).alias("place"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(mark, {64 - SEEN_BITS}) % 64 as int)))")
                 .alias("bits")).toArrow())
    table = np.zeros(2**SEEN_BITS // 64, dtype=np.int64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, group: int = 5,
                      doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Where every document repeats passages of benchmark items.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside a
    shared window), spans (first word and end of each run of such words) and
    items (the ids, as sorted strings, of the items with a shared window). The
    last two are null where nothing is shared.

    Texts are compared as words without case, over their whole length. A window
    is ``window`` words long; an item with fewer words, but not none, is one
    window. Null and empty texts have no words. Items without an id count for
    n_hit only; repeated items and items with the same id count once. Repeated
    documents each get their row. Empty tables share nothing.
    """
    item_windows = with_windows(_numbered(items.withColumn(item_id, F.col(item_id).cast("string")), item_id, text),
                                range(1, window + 1), group)
    item_windows = stored(item_windows.select("name", "n_words", F.inline("windows"))
                          .where(F.col("size") == F.least("n_words", F.lit(window)))
                          .select("name", "mark", "window", "size").distinct(), "item-windows")
    sizes = sorted(r.size_ for r in item_windows.select(F.col("size").alias("size_")).distinct().collect())

    # Windows that occur in the same items form a class, so that a document meets
    # each item once and not once per window.
    kinds = item_windows.groupBy("mark", "window").agg(
        *[F.expr(f"bit_xor(xxhash64({seed}, name))").alias(f"class{seed}") for seed in (0, 1)])
    owners = (kinds.groupBy("class0", "class1").agg(F.min(F.struct("mark", "window")).alias("one"))
              .select("class0", "class1", "one.*").join(item_windows, ["mark", "window"])
              .select("class0", "class1", "name"))

    found = stored(with_windows(_numbered(docs, doc_id, text), sizes, group, _seen(item_windows)), "marked-documents")
    hits = stored(found.select("key", F.inline("windows")).join(kinds, ["mark", "window"])
                  .select("key", "start", (F.col("start") + F.col("size")).alias("stop"), "class0", "class1"),
                  "benchmark-hits")

    earlier = Window.partitionBy("key").orderBy("start", "stop")
    reach = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = (hits.select("key", "start", "stop").distinct()
             .withColumn("fresh", F.when(F.col("start") <= reach, 0).otherwise(1))
             .withColumn("run", F.sum("fresh").over(earlier))
             .groupBy("key", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
             .groupBy("key").agg(F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
                                 F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    named = (hits.select("key", "class0", "class1").distinct().join(owners, ["class0", "class1"])
             .groupBy("key").agg(F.sort_array(F.collect_set("name")).alias("items")))
    return (found.select("key", F.col("name").alias(doc_id), "n_words")
            .join(spans, "key", "left").join(named, "key", "left")
            .select(doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "spans", "items"))
