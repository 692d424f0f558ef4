"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance matrix is summed up over all rows in tasks; only its d x d
entries reach the driver. There it is brought to tridiagonal form by
Householder reflections, Sturm counts bisect for its largest eigenvalues, and
inverse iteration finds their vectors. Every row is then projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.llm.frames import stored

# Components with a smaller share of the variance are rounding noise.
LEAST_SHARE = 1e-12
# Eigenvalues closer than this share of the largest one count as a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflectors) of a symmetric matrix.

    The k-th reflector v stands for I - 2 v v' on all places after k.
    """
    rest, reflectors = np.array(matrix, dtype=float), []
    off = np.zeros(max(0, len(rest) - 1))
    for k in range(len(off)):
        v = rest[k + 1:, k].copy()
        off[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= off[k]
        v /= np.linalg.norm(v) or 1.0
        block = rest[k + 1:, k + 1:]
        w = 2 * (block @ v)
        w -= (v @ w) * v
        block -= np.outer(v, w) + np.outer(w, v)
        reflectors.append(v)
    return np.diag(rest).copy(), off, reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``at``.

    That many pivots of the shifted matrix are negative.
    """
    tiny = np.finfo(float).tiny ** 0.5
    squares = np.concatenate([[0.0], off**2])
    pivot, below = np.ones(len(at)), np.zeros(len(at), dtype=int)
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, bisected until no double lies between."""
    around = np.concatenate([[0.0], np.abs(off)]) + np.concatenate([np.abs(off), [0.0]])
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    smaller = len(diagonal) - 1 - np.arange(count)  # eigenvalues before the wanted one
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= smaller
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, reflectors: list[np.ndarray],
                 values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the full matrix as rows, the largest entry positive.

    Inverse iteration starts from random vectors. Those of a cluster are made
    orthogonal to one another in every step.
    """
    dims = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(matrix).max() or 1.0
    draw, found = np.random.default_rng(0), np.zeros((len(values), dims))
    for i, value in enumerate(values):
        near = found[:i][np.abs(values[:i] - value) <= CLUSTER * scale]
        # Off the eigenvalue by a little, as the system would have no solution otherwise.
        shifted = matrix - (value + 4 * np.finfo(float).eps * scale * (i + 1)) * np.eye(dims)
        vector = draw.normal(size=dims)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= near.T @ (near @ vector)
            vector /= np.linalg.norm(vector)
        found[i] = vector
    for k, v in reversed(list(enumerate(reflectors))):
        found[:, k + 1:] -= 2 * np.outer(found[:, k + 1:] @ v, v)
    return found * np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(len(batch), -1)


def summed(rows: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``function`` over all batches of vectors, flattened.

    Every task adds up its own batches, and Spark adds the tasks' sums entry by
    entry, so the driver gets one row per entry of the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(function(_matrix(batch)) for batch in batches if len(batch))
        if not np.isscalar(total):
            total = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = (rows.mapInArrow(run, f"place bigint, value {kind}").groupBy("place")
             .agg(F.sum("value").alias("value")).orderBy("place").toArrow())
    return found["value"].to_numpy()


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Project every vector on the leading components and scale these to variance one.

    ``rows`` has vec_id and v (equally long integer vectors). The fit uses every
    distinct vector once, so copies don't weigh more. Returns for every row and
    component: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation, whitened, explained (share of the total variance) and
    identity_error, the largest difference between the covariance of the
    whitened vectors and the identity.

    deviation is the exact sum over dimensions of (n * x - sum of x) squared,
    null beyond the range of long. Components without variance are left out, so
    a table without two different vectors gives no rows. Repeated rows each get theirs.
    """
    spark = rows.sparkSession
    fit = stored(rows.select("v").distinct(), "distinct-vectors")
    n = fit.count()
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    if n < 2:
        return empty
    sums = summed(fit, lambda x: x.sum(axis=0), "bigint")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    dims = len(sums)
    covariance = summed(fit, products, "double").reshape(dims, dims) / n
    diagonal, off, reflectors = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, off, min(components, dims))
    values = values[values > LEAST_SHARE * np.trace(covariance)]
    axes = eigenvectors(diagonal, off, reflectors, values) / np.sqrt(values)[:, None]
    explained = values / np.trace(covariance)
    count = len(values)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch) - mean) @ axes.T
            yield pa.RecordBatch.from_arrays([pa.array(w) for w in found.T], [f"w{i}" for i in range(count)])

    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    spread = (fit.mapInArrow(projected, ", ".join(f"w{i} double" for i in range(count)))
              .agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first())
    error = max(abs(found - (i == j)) for found, (i, j) in zip(spread, pairs, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            apart = n * x - sums
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            times = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(times)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                 deviation.take(pa.array(times)), pa.array(((x - mean) @ axes.T).ravel()),
                 pa.array(np.tile(explained, len(batch)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    return (rows.mapInArrow(run, "vec_id bigint, component int, deviation bigint, whitened double, explained double")
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                    F.lit(float(error)).alias("identity_error")))
