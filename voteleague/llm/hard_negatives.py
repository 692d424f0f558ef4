"""Hard negatives for contrastive training, found through an inverted multi-index.

Vectors are cut in half, and each half has a codebook of its own. A pair of
codewords, one for each half, makes a cell. What a query can score in a cell
is at most the sum of two half scores: each half's product with the codeword,
plus the query's length times the cell's radius there. A heap goes through
the cells by falling sums and stops where no cell can add to the results.

A query asks for the best rows within windows of scores, of its own label or
of others. It first looks at the most promising cells; the scores found there
certify which of the other cells it still needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voteleague.llm.frames import shuffle_tasks, stored
from voteleague.llm.vectors import inner_products

CODEWORDS = 16
# The codebooks are fitted on so many vectors at most; all vectors are indexed.
SAMPLE = 8192
SHELF = 4096
FIRST_LOOK = 2048
QUERY_GROUP = 256

LEAST, MOST = -2**62, 2**62


def codebook(points: np.ndarray, size: int, seed: int = 0, steps: int = 10) -> np.ndarray:
    """Up to ``size`` centres of the points, each moved to the mean of those nearest to it."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:size]]
    for _ in range(steps):
        nearest, _ = nearest_codeword(points, centres)
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of every point's nearest centre."""
    place = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return place, np.linalg.norm(points - centres[place], axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) for all pairs of first[i] and second[j], by falling sum."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, a[i], b[j]
        if j + 1 < len(b):
            heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


@dataclass(frozen=True)
class Cells:
    """The codebooks, and each cell's number of rows and radius in either half.

    There is one cell per pair of codewords, so none of this grows with the data.
    """

    books: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    radii: tuple[np.ndarray, np.ndarray]

    def by_bound(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """(highest possible score, cell) of all cells with rows, the most promising first."""
        half, bounds = self.books[0].shape[1], []
        for part, book, radii, axis in ((query[:half], self.books[0], self.radii[0], 1),
                                        (query[half:], self.books[1], self.radii[1], 0)):
            bounds.append(book @ part + np.linalg.norm(part) * radii.max(axis=axis))
        slack = 1e-6 * (1 + np.linalg.norm(query))  # for rounding
        for bound, i, j in cells_by_bound(*bounds):
            if self.sizes[i, j]:
                yield bound + slack, i * len(self.books[1]) + j


def build_index(rows: DataFrame, codewords: int = CODEWORDS, sample: int = SAMPLE
                ) -> tuple[DataFrame, Cells] | None:
    """Index ``rows`` of (vec_id, label, v); None if there are none.

    The vectors lie on shelves, rows of one cell with the ids, labels and
    components of up to SHELF vectors.
    """
    picked = rows.orderBy(F.xxhash64("vec_id")).limit(sample).select("v").toArrow()
    if not len(picked):
        return None
    points = picked["v"].combine_chunks().flatten().to_numpy().reshape(len(picked), -1).astype(float)
    half = (points.shape[1] + 1) // 2
    books = codebook(points[:, :half], codewords), codebook(points[:, half:], codewords)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("v").flatten().to_numpy().reshape(len(batch), -1).astype(float)
            i, far_i = nearest_codeword(vectors[:, :half], books[0])
            j, far_j = nearest_codeword(vectors[:, half:], books[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(i * len(books[1]) + j), pa.array(far_i), pa.array(far_j)],
                [*batch.schema.names, "cell", "far1", "far2"])

    def shelved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            for cell in np.unique(cells):
                low, high = np.searchsorted(cells, [cell, cell + 1])
                for at in range(low, high, SHELF):
                    part = batch.slice(at, min(SHELF, high - at))
                    whole = [part.column(c).to_numpy().astype(np.int64).tobytes() for c in ("vec_id", "label")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([cell]), pa.array([len(part)]),
                         *[pa.array([part.column(c).to_numpy().max()]) for c in ("far1", "far2")],
                         *[pa.array([x], pa.binary()) for x in (*whole, part.column("v").flatten().to_numpy().tobytes())]],
                        ["cell", "size", "far1", "far2", "ids", "labels", "vectors"])

    schema = "vec_id bigint, label int, v array<bigint>, cell bigint, far1 double, far2 double"
    # Ranges split a cell that holds a large share of all rows.
    shelves = stored(rows.select("vec_id", F.col("label").cast("int"), "v").mapInArrow(keyed, schema)
                     .repartitionByRange(shuffle_tasks(rows), "cell", "vec_id").sortWithinPartitions("cell")
                     .mapInArrow(shelved, "cell bigint, size bigint, far1 double, far2 double, "
                                          "ids binary, labels binary, vectors binary"), "multi-index")
    shape = len(books[0]), len(books[1])
    sizes, far1, far2 = np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    for r in shelves.groupBy("cell").agg(F.sum("size").alias("n"), F.max("far1"), F.max("far2")).collect():
        sizes.flat[r[0]], far1.flat[r[0]], far2.flat[r[0]] = r[1:]
    return shelves, Cells(books, sizes, (far1, far2))


QUERY_PARTS = ("q_ids", "q_labels", "q_vectors", "q_lows", "q_highs", "q_least")
FOUND_TYPE = "query_id bigint, window int, vec_id bigint, score bigint"


def best_in_windows(shelves: DataFrame, cells: Cells, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best rows within each window of scores of every query.

    ``queries`` has vec_id, label, v and equally long arrays lows and highs,
    the ends of its windows; an end below its start makes an empty window. Rows
    have the query's label or, without ``same_label``, another one; a query
    never finds itself. Returns query_id, window (from 0), rank, vec_id and
    score; of equal scores the smaller vec_id ranks first.
    """
    def visits(again: bool):
        """One row per cell and group of queries that look at it."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), QUERY_GROUP):
                    part = batch.slice(at, QUERY_GROUP)
                    columns = [part.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label")]
                    columns += [part.column(c).flatten().to_numpy().reshape(len(part), -1)
                                for c in ("v", "lows", "highs", "least")]
                    needed = columns[5].min(axis=1)
                    looks: dict[int, list[int]] = {}
                    for i, vector in enumerate(columns[2]):
                        covered = 0
                        for bound, cell in cells.by_bound(vector):
                            if bound < needed[i] or (covered >= FIRST_LOOK and not again):
                                break
                            if covered >= FIRST_LOOK or not again:
                                looks.setdefault(cell, []).append(i)
                            covered += cells.sizes.flat[cell]
                    for cell, members in looks.items():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([cell], pa.int64()), *[pa.array([c[members].tobytes()], pa.binary()) for c in columns]],
                            ["cell", *QUERY_PARTS])
        return run

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                stock = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                q_ids = np.frombuffer(row["q_ids"], np.int64)
                q_labels, vectors, lows, highs, least = (
                    np.frombuffer(row[c], np.int64).reshape(len(q_ids), -1) for c in QUERY_PARTS[1:])
                scores = inner_products(stock, vectors).T
                wanted = ((scores >= least.min(axis=1)[:, None]) & (ids != q_ids[:, None])
                          & ((labels == q_labels) == same_label))
                query, place = np.nonzero(wanted)
                score, found = scores[query, place], ids[place]
                for window in range(lows.shape[1]):
                    inside = np.flatnonzero((score >= least[query, window]) & (score <= highs[query, window]))
                    order = inside[np.lexsort((found[inside], -score[inside], query[inside]))]
                    first = np.searchsorted(query[order], query[order])
                    best = order[np.arange(len(order)) - first < k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(q_ids[query[best]]), pa.array(np.full(len(best), window, np.int32)),
                         pa.array(found[best]), pa.array(score[best])], ["query_id", "window", "vec_id", "score"])

    visit_type = "cell bigint, " + ", ".join(f"{c} binary" for c in QUERY_PARTS)
    stock = shelves.select("cell", "ids", "labels", "vectors")
    order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")

    def look(queries: DataFrame, again: bool) -> DataFrame:
        asked = queries.select("vec_id", "label", "v", "lows", "highs", "least").mapInArrow(visits(again), visit_type)
        # Spark would take what is asked to be as small as the queries, and broadcast it.
        return stock.join(asked.hint("merge"), "cell").drop("cell").mapInArrow(scored, FOUND_TYPE)

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    early = stored(ranked(look(queries.withColumn("least", F.col("lows")), again=False)), "early-finds")
    # A full window needs nothing below its worst row; an empty one needs nothing at all.
    worst = (early.where(F.col("rank") == k).groupBy("query_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("worst")))
    least = F.transform("lows", lambda low, i: F.when(F.element_at("highs", i + 1) < low, MOST)
                        .otherwise(F.coalesce(F.element_at("worst", i), low)))
    rest = (queries.join(worst, queries["vec_id"] == worst["query_id"], "left").withColumn("least", least))
    return ranked(early.drop("rank").unionByName(look(rest, again=True)))


def at_least_percent(score: Column, percent: int) -> Column:
    """The smallest integer that is at least ``percent`` % of an integer score."""
    return -F.floor(-score * percent / F.lit(100))


def hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``rows`` has vec_id, label and v (equally long integer vectors). Anchors are
    the rows whose vec_id is divisible by ``every``, and an anchor's positives
    are the best rows of its label. For each positive the negatives are the best
    rows of other labels that score at least ``percent`` % of the positive's
    score and at most that score. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; of equal scores the smaller
    vec_id comes first.

    Rows without id, label or vector take no part. Of rows with the same vec_id
    the smallest by label and vector counts. Results are exact: what the
    codebooks are only decides how much can be skipped.
    """
    spark = rows.sparkSession
    rows = stored(rows.where("vec_id is not null and label is not null and v is not null")
                  .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("one"))
                  .select("vec_id", "one.*"), "labelled-vectors")
    index = build_index(rows)
    if index is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    anchors = rows.where(F.col("vec_id") % every == 0)
    everything = anchors.withColumns({"lows": F.array(F.lit(LEAST)), "highs": F.array(F.lit(MOST))})
    found = stored(best_in_windows(*index, everything, True, positives), "positives").select(
        F.col("query_id").alias("anchor_id"), (F.col("rank") - 1).alias("window"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    ends = found.groupBy("anchor_id").agg(F.map_from_entries(
        F.collect_list(F.struct("window", "positive_score"))).alias("ends"))
    windows = F.sequence(F.lit(0), F.lit(positives - 1))
    highs = F.transform(windows, lambda i: F.coalesce(F.element_at("ends", i), F.lit(LEAST)))
    lows = F.transform(windows, lambda i: F.coalesce(at_least_percent(F.element_at("ends", i), percent), F.lit(MOST)))
    asking = anchors.join(ends, anchors["vec_id"] == ends["anchor_id"]).withColumns({"lows": lows, "highs": highs})
    return (best_in_windows(*index, asking, False, negatives)
            .select(F.col("query_id").alias("anchor_id"), "window", "rank", F.col("vec_id").alias("negative_id"),
                    F.col("score").alias("negative_score"))
            .join(found, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
