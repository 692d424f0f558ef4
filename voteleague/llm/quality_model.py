"""Text quality by logistic regression over hashed word n-grams.

Features are single words and pairs of neighbours, each as written in lower
case and as its shape (``The$$$`` has the shape ``Aa$``), so that junk is
recognised in words never seen before. Weights come from follow-the-
regularised-leader updates; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.llm.language_id import fold
from voteleague.llm.textbytes import BYTE_VALUES, LOWER, PrefixHash, mix, split_words, text_chunks

FEATURE_BITS = 18
_PAIR = np.uint64(0xD6E8FEB86659FD93)

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[list(range(97, 123)) + list(range(0x80, 0x100))] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


def word_features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the feature numbers of its words and word pairs, repeats included."""
    for first, end, data, offsets in text_chunks(column):
        starts, ends, bounds = split_words(data, offsets)
        words = PrefixHash(BYTE_VALUES[LOWER[data]]).of(starts, ends)
        shape = _SHAPE[data]
        kept = np.ones(len(data), dtype=bool)  # the first of equal neighbours
        kept[1:] = shape[1:] != shape[:-1]
        kept[starts] = True
        places = np.concatenate([[0], np.cumsum(kept)])
        shapes = mix(PrefixHash(BYTE_VALUES[shape[kept]]).of(places[starts], places[ends]) + _PAIR)
        slots = []
        for kind in (words, shapes):
            pairs = mix(kind[:-1] * _PAIR + kind[1:])
            slots += [(x >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for x in (kind, pairs)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            pair_end = max(a, b - 1)
            yield np.concatenate([slots[0][a:b], slots[1][a:pair_end], slots[2][a:b], slots[3][a:pair_end]])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        """Probability of label 1; a text without words gets the share of label 1."""
        total = self.bias + self.weights[features].sum() / np.sqrt(max(1, len(features)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def follow_the_leader(rows: list[tuple[np.ndarray, int]], passes: int = 3, rate: float = 0.3,
                      l1: float = 0.05, l2: float = 1.0, seed: int = 0) -> QualityModel:
    """Fit weights with one update per document.

    ``sums`` holds each feature's gradients, less what its weight changes
    already account for, and ``squares`` their squares. A weight follows from
    the two: zero while the sum is within ``l1``, otherwise the minimum of the
    regularised problem so far.
    """
    share = (sum(label for _, label in rows) + 1) / (len(rows) + 2)
    base = float(np.log(share / (1 - share)))
    sums, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(0, np.abs(z) - l1) / ((1 + np.sqrt(n)) / rate + l2)

    rng = np.random.default_rng(seed)
    prepared = [(*np.unique(f, return_counts=True), max(1, len(f)), label) for f, label in rows]
    for _ in range(passes):
        for i in rng.permutation(len(prepared)):
            at, counts, size, label = prepared[i]
            x = counts / np.sqrt(size)
            z, n = sums[at], squares[at]
            now = weights(z, n)
            guess = 1 / (1 + np.exp(-np.clip(base + now @ x, -30, 30)))
            slope = (guess - label) * x
            grown = n + slope * slope
            sums[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * now
            squares[at] = grown
    return QualityModel(weights(sums, squares).astype(np.float32), base)


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 6000,
                  seed: int = 0) -> QualityModel:
    """Fit on about ``most_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1). The
    bound keeps the sample's features on the driver to some tens of megabytes.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = most_rows / max(1, labels.count())
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [f.tobytes() for f in word_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(features, pa.binary())],
                ["doc_id", "quality", "features"])

    chosen = labels.where(draw < share).dropDuplicates(["doc_id"])
    # At most about most_rows ids, so they can go to every task.
    rows = (docs.where(draw < share).join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
            .mapInArrow(run, "doc_id bigint, quality int, features binary").toPandas()
            .sort_values(["doc_id", "features"]))
    pairs = zip(rows["features"], rows["quality"], strict=True)
    return follow_the_leader([(np.frombuffer(f, np.int32), int(q)) for f, q in pairs], seed=seed)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0,
                  threshold: float = 0.3) -> DataFrame:
    """Learn from all folds but one and score every row of ``docs`` (doc_id, text).

    Returns doc_id, held_out, score (probability of quality 1) and predicted
    (score reaches ``threshold``). Null and empty texts get the share of
    quality 1 among the learnt documents; without labels that is a half.
    """
    learn = fold(F.col("doc_id"), folds) != held_fold
    model = learn_quality(docs.where(learn).select("doc_id", "text"), labels.where(learn))
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(f) for f in word_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id bigint, score double")
            .select("doc_id", F.coalesce(~learn, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
