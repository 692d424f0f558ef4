"""Packing documents into training sequences, bulk-synchronous best fit.

Only documents longer than a sequence are cut. All others, longest first, go
into the smallest gap that holds them. Pieces of one length are
interchangeable, and so are gaps of one size, so both are kept as sorted runs
(length, count). A sweep matches the pieces of one length with the gaps at or
above it, smallest first, one piece per gap; rank within the run decides which
piece gets which gap. After each sweep the gaps are updated and the next sweep
begins. The runs are at most as many as a sequence has tokens, however large
the corpus; tasks number the pieces within their run and look up their place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteleague.llm.frames import stored
from voteleague.llm.tokens import encoder

PIECES_TYPE = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
               "task int, turn bigint")
PLACES_TYPE = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
               "sequence_id bigint, offset bigint")


def document_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int,
                    keeps_white: bool = False) -> DataFrame:
    """Cut every text's ids, with ``end_id`` appended, into pieces of up to ``capacity``.

    Each piece also gets its writing task and its turn among that task's pieces
    of equal length. A null or empty text is one piece holding the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition, keeps_white), np.uint32(end_id).tobytes()
        task, turns = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        names = [f.split()[0] for f in PIECES_TYPE.split(", ")]
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((key.as_py(), piece, at // 4, length, crc32(part), task,
                                 int(turns[length])))
                    turns[length] += 1
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            kinds = [pa.int32() if n in ("piece", "task") else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES_TYPE)


def plan_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where runs of equal pieces go, given how many pieces there are of each length.

    Rows of (length, first rank, number, first sequence, offset), sorted: piece
    ``rank`` of that length goes to sequence first sequence + rank - first rank.
    """
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
    places, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            filled = []
            for gap in sorted(g for g, runs in gaps.items() if g >= length and runs):
                while gaps[gap] and left:
                    first, number = gaps[gap].pop()
                    used = min(number, left)
                    places.append((length, rank, used, first, capacity - gap))
                    filled.append((gap - length, first, used))
                    if used < number:
                        gaps[gap].append((first + used, number - used))
                    rank, left = rank + used, left - used
                if not left:
                    break
            if not filled:
                opened = -(-left // (capacity // length))
                places.append((length, rank, opened, n_sequences, 0))
                filled.append((capacity - length, n_sequences, opened))
                rank, left, n_sequences = rank + opened, left - opened, n_sequences + opened
            for gap, first, number in filled:
                gaps[gap].append((first, number))
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its sequence_id and offset. ``pieces`` must be stored."""
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = per_task.select("length", "task",
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    plan = spark.sparkContext.broadcast(plan_places(counts, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = plan.value.T
        keys = (length << 48) + first
        for batch in batches:
            sizes, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (sizes << 48) + ranks, side="right") - 1
            columns = [batch.column(i) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[at] + ranks - first[at]), pa.array(offset[at])],
                [f.split()[0] for f in PLACES_TYPE.split(", ")])

    return (pieces.join(starts, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first") + F.col("turn")).alias("rank"))
            .mapInArrow(run, PLACES_TYPE))


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 2048,
                   keeps_white: bool = False) -> DataFrame:
    """Pack whole texts into few sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, piece, start (ids of its document before it),
    length, ids_crc32, sequence_id and offset there, without gaps from 0.
    Repeated rows are packed once each; an empty table gives an empty result.
    """
    pieces = stored(document_pieces(docs, definition, end_id, capacity, keeps_white), "pieces")
    return place_pieces(pieces, capacity)
