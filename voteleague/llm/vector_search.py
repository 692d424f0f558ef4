"""Exact search for the vectors with the highest inner products.

Vectors get one more component that makes all of them equally long; then the
highest inner product is the smallest distance, and distances obey the
triangle inequality. The index keys each vector by its nearest pivot and its
distance from it, and cuts the vectors of a pivot into rings by that distance.
A query first looks around itself. The worst of its best results then bounds
how far a better vector can be, so the query is sent only to the rings within
reach, and what it looks at there shrinks as results improve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteleague.llm.frames import shuffle_tasks, stored
from voteleague.llm.vectors import inner_products

PIVOTS = 32
# Rings around each pivot, with about equally many vectors each.
RINGS = 4
SHELF = 4096
QUERY_GROUP = 256

INDEX_TYPE = "ring int, cells binary, far binary, ids binary, vectors binary"
QUERY_TYPE = "ids binary, vectors binary, least binary"


def reach(squared_length: np.ndarray, longest: float, least: np.ndarray) -> np.ndarray:
    """How far from a query of that length a vector can be that scores at least ``least``."""
    return np.sqrt(np.maximum(0, squared_length + longest - 2 * least)) * (1 + 1e-9) + 1e-3


def rings_in_reach(apart: np.ndarray, radius: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Which rings (second axis) can hold a vector within ``radius`` of each query (first axis).

    ``apart`` has each query's distance from the ring's pivot, ``near`` and
    ``far`` the smallest and largest distance of the ring's vectors from it.
    """
    return np.maximum(apart - far, near - apart) <= radius[:, None]


class Best:
    """The k best (score, id) of one query; of equal scores the smaller id is better."""

    def __init__(self, k: int, least: float = -np.inf):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = least

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.least
        scores, ids = np.append(self.scores, scores[near]), np.append(self.ids, ids[near])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(self.least, self.scores[-1])


def top_inner_products(rows: DataFrame, every: int, k: int = 5, seed: int = 0) -> DataFrame:
    """For each query its ``k`` highest inner products among all other vectors.

    ``rows`` has vec_id and v (integers); queries are the rows whose vec_id is
    divisible by ``every``. Returns query_id, rank from 1, vec_id and score; of
    equal scores the smaller vec_id ranks first. Repeated rows count as one vector.
    Results are exact: pivots, a fixed number picked by a hash of their id, only
    decide what can be skipped.
    """
    spark = rows.sparkSession
    rows = stored(rows.dropDuplicates(["vec_id"]), "vectors")
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest = rows.agg(F.max(length)).first()[0]
    picked = rows.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(PIVOTS).collect()
    if not picked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.array([r.v for r in picked], dtype=float)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(0, longest - (pivots**2).sum(axis=1)))])
    dims = pivots.shape[1] - 1

    def from_pivots(vectors: np.ndarray, lift: bool) -> np.ndarray:
        """Distances from all pivots; queries have 0 as their additional component."""
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(0, longest - squares)) if lift else np.zeros(len(vectors))
        lengths = squares + extra**2
        apart = (lengths[:, None] + (pivots**2).sum(axis=1)
                 - 2 * np.column_stack([vectors, extra]) @ pivots.T)
        return np.sqrt(np.maximum(0, apart))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("v").values.to_numpy().reshape(-1, dims)
            apart = from_pivots(vectors, lift=True)
            cell = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(cell.astype(np.int32)),
                 pa.array(apart[np.arange(len(cell)), cell])], ["vec_id", "v", "cell", "far"])

    keys = stored(rows.mapInArrow(keyed, "vec_id bigint, v array<bigint>, cell int, far double"), "keyed-vectors")
    shares = F.array(*[F.lit(i / RINGS) for i in range(1, RINGS)])
    edges = {r.cell: np.unique(r.edges) for r in keys.groupBy("cell").agg(
        F.percentile_approx("far", shares, F.lit(1000)).alias("edges")).collect()}

    def ring_of(cells: np.ndarray, far: np.ndarray) -> np.ndarray:
        rings = cells * RINGS
        for cell in np.unique(cells):
            mine = cells == cell
            rings[mine] += np.searchsorted(edges[cell], far[mine], side="right").astype(rings.dtype)
        return rings

    def shelved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = ring_of(batch.column("cell").to_numpy(), batch.column("far").to_numpy())
            for ring in np.unique(rings):
                low, high = np.searchsorted(rings, [ring, ring + 1])
                for at in range(low, high, SHELF):
                    part = batch.slice(at, min(SHELF, high - at))
                    vectors = part.column("v").flatten().to_numpy()
                    columns = [part.column(c).to_numpy().tobytes() for c in ("cell", "far", "vec_id")]
                    far = part.column("far").to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ring], pa.int32()), *[pa.array([c], pa.binary()) for c in (*columns, vectors.tobytes())],
                         pa.array([far[0]]), pa.array([far[-1]])],
                        ["ring", "cells", "far", "ids", "vectors", "nearest", "farthest"])

    index = stored(keys.repartitionByRange(shuffle_tasks(rows), "cell", "far", "vec_id")
                   .sortWithinPartitions("cell", "far", "vec_id")
                   .mapInArrow(shelved, f"{INDEX_TYPE}, nearest double, farthest double"), "vector-index")
    # One row per ring, so at most PIVOTS * RINGS.
    ends = sorted(tuple(r) for r in index.groupBy("ring").agg(F.min("nearest"), F.max("farthest")).collect())
    rings, near, farthest = (np.array(x) for x in zip(*ends, strict=True))

    def search(shelf: dict, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> list[Best]:
        cells, far = np.frombuffer(shelf["cells"], np.int32), np.frombuffer(shelf["far"])
        there = np.frombuffer(shelf["ids"], np.int64)
        stock = np.frombuffer(shelf["vectors"], np.int64).reshape(-1, dims)
        products = inner_products(stock, vectors)
        apart, lengths = from_pivots(vectors, lift=False), (vectors.astype(float) ** 2).sum(axis=1)
        sections = [(c, *np.searchsorted(cells, [c, c + 1])) for c in np.unique(cells)]
        found = []
        for i in range(len(vectors)):
            best = Best(k, least[i])
            # Nearest rings first.
            gaps = [max(0.0, apart[i, c] - far[b - 1], far[a] - apart[i, c]) for c, a, b in sections]
            for s in np.argsort(gaps):
                c, a, b = sections[s]
                radius = reach(lengths[i], longest, best.least)
                if gaps[s] > radius:
                    break
                low, high = a + np.searchsorted(far[a:b], [apart[i, c] - radius, apart[i, c] + radius])
                scores = products[low:high, i]
                other = there[low:high] != ids[i]
                best.add(scores[other], there[low:high][other])
            found.append(best)
        return found

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries with a score that their k best reach, seen on the query's own shelf."""
        for batch in batches:
            for shelf in batch.to_pylist():
                ids = np.frombuffer(shelf["ids"], np.int64)
                mine = ids % every == 0
                ids = ids[mine]
                vectors = np.frombuffer(shelf["vectors"], np.int64).reshape(-1, dims)[mine]
                found = search(shelf, ids, vectors, np.full(len(ids), -np.inf))
                least = np.array([b.least for b in found], dtype=float)
                for at in range(0, len(ids), QUERY_GROUP):
                    part = slice(at, at + QUERY_GROUP)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x[part].tobytes()], pa.binary()) for x in (ids, vectors, least)],
                        ["ids", "vectors", "least"])

    def all_shelves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["q_ids"], np.int64)
                vectors = np.frombuffer(row["q_vectors"], np.int64).reshape(-1, dims)
                found = search(row, ids, vectors, np.frombuffer(row["q_least"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(b.ids) for b in found])),
                     pa.array(np.concatenate([b.ids for b in found])),
                     pa.array(np.concatenate([b.scores for b in found]))], ["query_id", "vec_id", "score"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per ring and group of queries with the ring in reach."""
        for batch in batches:
            found = [b"".join(batch.column(c).to_pylist()) for c in ("ids", "vectors", "least")]
            ids, least = np.frombuffer(found[0], np.int64), np.frombuffer(found[2])
            vectors = np.frombuffer(found[1], np.int64).reshape(-1, dims)
            for at in range(0, len(ids), QUERY_GROUP):
                group = [x[at:at + QUERY_GROUP] for x in (ids, vectors, least)]
                radius = reach((group[1].astype(float) ** 2).sum(axis=1), longest, group[2])
                apart = from_pivots(group[1], lift=False)[:, rings // RINGS]
                for ring, members in zip(rings, rings_in_reach(apart, radius, near, farthest).T, strict=True):
                    if members.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([ring], pa.int32()), *[pa.array([x[members].tobytes()], pa.binary()) for x in group]],
                            ["ring", "q_ids", "q_vectors", "q_least"])

    queries = stored(index.mapInArrow(first_look, QUERY_TYPE), "queries").mapInArrow(
        visits, "ring int, q_ids binary, q_vectors binary, q_least binary")
    # Spark would take the queries to be as small as what they are made from, and broadcast them.
    found = (index.drop("nearest", "farthest").join(queries.hint("merge"), "ring").drop("ring")
             .mapInArrow(all_shelves, "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
