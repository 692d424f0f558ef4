"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. One linear classifier per bit,
over hashed three-byte sequences, predicts that bit for a text; the language
whose codeword loses least against all predictions wins. One wrong bit does
not change the answer, and two codewords nearly as close mark a doubtful text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voteleague.llm.textbytes import LOWER, text_chunks

FEATURES = 1 << 12
UNKNOWN = "und"

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def sequence_shares(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the square roots of its shares of hashed three-byte sequences."""
    for first, end, data, offsets in text_chunks(column):
        low = LOWER[data].astype(np.uint32)
        slots = np.zeros(len(data), dtype=np.int64)
        if len(data) > 2:
            mixed = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77)
            slots[:-2] = ((mixed + low[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)).astype(np.int64)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            counts = np.bincount(slots[a:max(a, b - 2)], minlength=FEATURES)
            yield np.sqrt(counts / max(1, b - a - 2)).astype(np.float32)


def has_letters(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    out = np.zeros(len(column), dtype=bool)
    for first, end, data, offsets in text_chunks(column):
        letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
        out[first:end] = letters[offsets[1:]] > letters[offsets[:-1]]
        for i in np.flatnonzero(~out[first:end]):
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
            out[first + i] = any(c.isalpha() for c in text)
    return out


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """``n`` codewords, the best of many random sets by their smallest distance."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(2, n)))))
    rng, best, best_distance = np.random.default_rng(seed), None, -1
    for _ in range(300):
        codes = rng.choice([-1.0, 1.0], (n, bits))
        apart = (bits - codes @ codes.T) / 2 + np.eye(n) * bits
        if apart.min() > best_distance:
            best, best_distance = codes, apart.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(best language's index, score from 0 to 1, doubtful) for rows of features.

        A bit's loss is the squared shortfall of its margin; confident bits
        thereby weigh more than unsure ones.
        """
        margins = features @ self.weights
        loss = (np.maximum(0, 1 - margins[:, None, :] * self.codes[None]) ** 2).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        top = np.sort(chance, axis=1)[:, ::-1]
        second = top[:, 1] if top.shape[1] > 1 else np.zeros(len(top))
        return loss.argmin(axis=1), top[:, 0], top[:, 0] < 2 * second


def learn_languages(labelled: DataFrame, per_language: int = 500, seed: int = 0) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language of (text, lang, key).

    The bound on the sample is what keeps the features on the driver small
    (16 kB a document); which documents are in it depends on their key alone.
    Each bit is a ridge regression, solved in the space of the documents.
    """
    sizes = {r.lang: r["count"] for r in labelled.where("lang is not null and text is not null")
             .groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 7)), np.zeros((FEATURES, 7), dtype=np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [s.tobytes() for s in sequence_shares(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(shares, pa.binary())],
                                             ["lang", "shares"])

    draw = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 20)) / float(1 << 20)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    rows = (labelled.where("text is not null").where(draw < share[F.col("lang")]).select("text", "lang")
            .mapInArrow(run, "lang string, shares binary").toPandas()
            .sort_values(["lang", "shares"]))
    languages = sorted(set(rows["lang"]))
    codes = codewords(len(languages), seed)
    x = np.stack([np.frombuffer(s, np.float32) for s in rows["shares"]]).astype(float)
    y = codes[[languages.index(lang) for lang in rows["lang"]]]
    weights = x.T @ np.linalg.solve(x @ x.T + 0.1 * np.eye(len(x)), y)
    return LanguageModel(languages, codes, weights.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(key, lang_pred, score, doubtful) for every row of ``docs`` (key, text).

    Null texts and texts without a letter are ``und`` with score 0; so is
    everything if the model knows no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            known = has_letters(texts) & bool(model.languages)
            names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            doubtful, rows, at = ~known, [], 0

            def decide() -> None:
                best, score, doubt = model.decode(np.stack(rows))
                part = np.arange(at, at + len(rows))[known[at:at + len(rows)]]
                names[part] = [model.languages[b] for b in best[part - at]]
                scores[part], doubtful[part] = score[part - at], doubt[part - at]

            for shares in sequence_shares(texts) if known.any() else ():
                rows.append(shares)
                if len(rows) == 500:
                    decide()
                    rows, at = [], at + 500
            if rows:
                decide()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.string()), pa.array(scores), pa.array(doubtful)],
                ["key", "lang_pred", "score", "doubtful"])

    return docs.select(F.col("key").cast("long"), "text").mapInArrow(
        run, "key bigint, lang_pred string, score double, doubtful boolean")


def fold(key: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def identify_languages(docs: DataFrame, folds: int = 3, held_fold: int = 1) -> DataFrame:
    """Learn from all folds of (doc_id, text, lang) but one and predict every document.

    Returns doc_id, held_out, lang_pred, score and doubtful. A row without an
    id is predicted but not learnt from.
    """
    held = F.coalesce(fold(F.col("doc_id"), folds) == held_fold, F.lit(False))
    model = learn_languages(docs.where(fold(F.col("doc_id"), folds) != held_fold)
                            .select("text", "lang", F.col("doc_id").alias("key")))
    return (predict_languages(docs.select(F.col("doc_id").alias("key"), "text"), model)
            .withColumnRenamed("key", "doc_id")
            .select("doc_id", held.alias("held_out"), "lang_pred", "score", "doubtful"))
