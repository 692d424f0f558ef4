"""Token files with random access: directly addressable codes.

An id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk
of every id, level 1 the second chunk of those ids that have one, and so on;
one bit per chunk says whether the id goes on. Counts of set bits every 512
positions (the rank directory) turn "the i-th id" into one look-up per level,
so any token is read without decoding its neighbours, in about 2 bytes an id.

A corpus is written as Parquet rows. Each row is one block: the ids of
consecutive documents as codes, with the documents' keys and lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voteleague.llm.frames import shuffle_tasks
from voteleague.llm.tokens import encoder

SAMPLE = 512
# A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18


class AddressableCodes:
    """A read-only sequence of non-negative ids below 2**32, kept as codes.

    Layout, little-endian: number of levels; for each level the number of
    chunks, the chunks, the bits (lowest first) and the directory.
    """

    def __init__(self, data: bytes):
        self.data, self.levels = data, []
        n_levels, at = int(np.frombuffer(data, "<u4", 1)[0]), 4
        for _ in range(n_levels):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + 4 + n)
            ranks = np.frombuffer(data, "<u4", -(-n // SAMPLE), at + 4 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 4 + n + len(bits) + 4 * len(ranks)

    @classmethod
    def encode(cls, ids: np.ndarray) -> AddressableCodes:
        rest, parts, n_levels = np.asarray(ids, dtype=np.uint32), [], 0
        while len(rest) or not n_levels:
            more = rest > 0xFF
            sums = np.concatenate([[0], np.cumsum(more)])[:-1] if len(rest) else np.zeros(0)
            parts += [np.uint32(len(rest)).tobytes(), (rest & 0xFF).astype(np.uint8).tobytes(),
                      np.packbits(more, bitorder="little").tobytes(),
                      sums[::SAMPLE].astype("<u4").tobytes()]
            rest, n_levels = rest[more] >> 8, n_levels + 1
        return cls(np.uint32(n_levels).tobytes() + b"".join(parts))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            first = i - i % SAMPLE
            near = np.unpackbits(bits[first >> 3:(i >> 3) + 1], bitorder="little")[:i - first]
            i = int(ranks[i // SAMPLE]) + int(near.sum())
        return value

    def all(self) -> np.ndarray:
        """All ids at once."""
        out = np.zeros(len(self), dtype="<u4")
        at = np.arange(len(self))
        for level, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            at = at[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return out


BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())])
BLOCKS_TYPE = "part int, block int, doc_ids array<bigint>, lengths array<bigint>, codes binary"


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int,
                 keeps_white: bool = True) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to a new folder ``path``.

    Rows are ordered by doc_id, null first; rows that share an id are ordered
    by a hash of their text. A null or empty text is just the end id. An empty
    table writes a folder without rows. ``definition`` is a tokenizer's JSON.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition, keeps_white), np.uint32(end_id).tobytes()
        part, block = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def done() -> pa.RecordBatch:
            codes = AddressableCodes.encode(np.frombuffer(b"".join(texts), "<u4")).data
            lengths = [len(t) // 4 for t in texts]
            return pa.RecordBatch.from_pydict(
                {"part": [part], "block": [block], "doc_ids": [keys], "lengths": [lengths],
                 "codes": [codes]}, schema=BLOCKS)

        for batch in batches:
            for key, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                keys.append(key.as_py())
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield done()
                    keys, texts, size, block = [], [], 0, block + 1
        if keys:
            yield done()

    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("tie", F.xxhash64("text"))
    (rows.repartitionByRange(shuffle_tasks(docs), "doc_id", "tie")
     .sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(run, BLOCKS_TYPE).write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per written document: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32.

    Everything comes from the files: blocks are decoded where they are read,
    and only one number per written part is summed across parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            for row in batch.to_pylist():
                ids = AddressableCodes(row["codes"]).all()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * n, pa.int32()),
                    "block": pa.array([row["block"]] * n, pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "near": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64())})

    blocks = spark.read.schema(BLOCKS_TYPE).parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"),
                                                       lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per part here, and the blocks of one part below: both stay small.
    part_starts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")),
                                                  F.lit(0)).alias("part_start"))
    block_starts = (sizes.withColumn("block_start", F.coalesce(
        F.sum("n").over(before.partitionBy("part").orderBy("block")), F.lit(0))).drop("n")
        .join(part_starts, "part")
        .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("first")))
    rows = blocks.mapInArrow(run, "part int, block int, doc_id bigint, near bigint, "
                                  "n_tokens bigint, ids_crc32 bigint")
    return (rows.join(block_starts, ["part", "block"])
            .select("doc_id", (F.col("first") + F.col("near")).alias("start"), "n_tokens",
                    "ids_crc32"))


def read_tokens(spark: SparkSession, path: str, doc_id: int, first: int = 0,
                count: int | None = None) -> list[int]:
    """Some ids of one document, read by position without decoding its block."""
    rows = (spark.read.schema(BLOCKS_TYPE).parquet(path)
            .where(F.array_contains("doc_ids", F.lit(doc_id))).limit(1).toPandas())
    if rows.empty:
        raise KeyError(doc_id)
    row: pd.Series = rows.iloc[0]
    i = list(row["doc_ids"]).index(doc_id)
    start, n = int(sum(row["lengths"][:i])), int(row["lengths"][i])
    codes = AddressableCodes(bytes(row["codes"]))
    return [codes[start + k] for k in range(first, n if count is None else min(n, first + count))]
