"""Quality filtering by rules that vote, weighted by their estimated accuracy.

Every rule looks at one property of a text and votes good, votes bad or
abstains. Each kind of junk has two rules that measure it in different ways.
Nobody labels anything: expectation-maximisation over the counts of vote
patterns estimates how common each kind is and how often each rule errs. Where
both rules tend to agree, their bad votes are believed; a rule that often
votes bad alone is found to misfire, and its lone votes count for little. A
document's probability of being free of every kind of junk decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voteleague.llm.frames import free_name, stored
from voteleague.llm.textbytes import (BYTE_VALUES, PrefixHash, split_words, text_chunks,
                                      window_hashes, word_hashes)

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_stutters", "n_echoes", "n_upper", "n_letters", "n_marks", "n_symbol_words",
          "n_upper_words", "n_mark_words", "n_odd_words"]
COUNTS_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_SYMBOL = _members(SYMBOLS)
_MARK = _members(b"!?")
_UPPER = _members(bytes(range(65, 91)))
_LETTER = _members(bytes([*range(65, 91), *range(97, 123), *range(0xC2, 0xF5)]))
_CHARACTER = _members(bytes([*range(0, 0x80), *range(0xC0, 0x100)]))


def _repeated(values: np.ndarray) -> np.ndarray:
    """Positions of the values that occur more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.flatnonzero(np.isin(values, twice)) if len(twice) else np.zeros(0, dtype=np.int64)


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts the rules look at, for each text of an Arrow column (null: no words)."""
    out = {c: np.zeros(len(column), dtype=np.int64) for c in COUNTS}
    for first, end, data, offsets in text_chunks(column):
        if not len(data):
            continue
        starts, ends, bounds = split_words(data, offsets)

        def per_text(flags: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(data) + 1, dtype=np.int32)
            np.cumsum(flags, out=sums[1:])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        characters = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(_CHARACTER[data], out=characters[1:])
        in_words = np.concatenate([[0], np.cumsum(characters[ends] - characters[starts])])
        at = slice(first, end)
        out["n_words"][at] = np.diff(bounds)
        out["word_chars"][at] = in_words[bounds[1:]] - in_words[bounds[:-1]]
        for name, table in (("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_letters", _LETTER),
                            ("n_marks", _MARK)):
            out[name][at] = per_text(table[data])

        def words_with(flags: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[bounds[1:]] - sums[bounds[:-1]]

        symbols = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(_SYMBOL[data], out=symbols[1:])
        length = np.diff(in_words)
        out["n_symbol_words"][at] = words_with(symbols[ends] > symbols[starts])
        out["n_mark_words"][at] = words_with(_MARK[data[ends - 1]])
        second = np.minimum(starts + 1, ends - 1)
        out["n_upper_words"][at] = words_with(_UPPER[data[starts]] & _UPPER[data[second]])
        out["n_odd_words"][at] = words_with((length < 2) | (length > 16))

        hashes = PrefixHash(BYTE_VALUES[data])
        each = hashes.of(starts, ends)
        words = PrefixHash(each)
        breaks = np.flatnonzero(data == 10)
        break_bounds = np.searchsorted(breaks, offsets)
        for i in range(end - first):
            a, b = bounds[i], bounds[i + 1]
            if b - a > WINDOW:
                twice = _repeated(window_hashes(words, a, b, WINDOW))
                if len(twice):
                    covered = np.zeros(b - a + 1, dtype=np.int64)
                    np.add.at(covered, twice, 1)
                    np.add.at(covered, twice + WINDOW, -1)
                    out["n_repeat_words"][first + i] = np.count_nonzero(np.cumsum(covered)[:-1])
            if b > a:
                out["n_stutters"][first + i] = np.count_nonzero(each[a + 1:b] == each[a:b - 1])
                out["n_echoes"][first + i] = np.count_nonzero(each[a + 2:b] == each[a:max(a, b - 2)])
                inner = breaks[break_bounds[i]:break_bounds[i + 1]]
                begin = np.concatenate([[offsets[i]], inner + 1])
                stop = np.concatenate([inner, [offsets[i + 1]]])
                full = (np.searchsorted(starts[a:b], stop) > np.searchsorted(starts[a:b], begin))
                keys = hashes.of(begin[full], stop[full]) + (stop - begin)[full].astype(np.uint64)
                out["n_lines"][first + i] = len(keys)
                out["n_dup_lines"][first + i] = len(keys) - len(np.unique(keys))
    return out


def with_counts(docs: DataFrame, text: str = "text", name: str = "counts") -> DataFrame:
    """Add one struct column of the text's counts to every row of ``docs``."""
    if name in docs.columns:
        raise ValueError(f"column {name} exists")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(text))
            struct = pa.StructArray.from_arrays([pa.array(counts[c]) for c in COUNTS], COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{name}` {COUNTS_TYPE}")


def rule_votes(counts: Column) -> dict[str, tuple[Column, Column]]:
    """For each kind of junk the votes of its two rules on a text: 1 good, -1 bad, 0 abstains."""
    words = F.greatest(counts["n_words"], F.lit(1))
    letters = F.greatest(counts["n_letters"], F.lit(1))
    lines = F.greatest(counts["n_lines"], F.lit(1))

    def votes(value: Column, good_upto: float, bad_from: float) -> Column:
        return F.when(value >= bad_from, -1).when(value <= good_upto, 1).otherwise(0)

    def per_word(count: str, good_upto: float, bad_from: float) -> Column:
        return votes(counts[count] / words, good_upto, bad_from)

    mean = counts["word_chars"] / words
    return {
        "symbols": (per_word("n_symbols", 0.02, 0.1), per_word("n_symbol_words", 0.02, 0.08)),
        "exclamations": (per_word("n_marks", 0.05, 0.4), per_word("n_mark_words", 0.05, 0.2)),
        "capitals": (votes(counts["n_upper"] / letters, 0.2, 0.5), per_word("n_upper_words", 0.1, 0.4)),
        "repeated lines": (votes(F.when(counts["n_dup_lines"] > 2, counts["n_dup_lines"] / lines)
                                 .otherwise(0.0), 0.2, 0.5), per_word("n_repeat_words", 0.02, 0.15)),
        "stuttering": (per_word("n_stutters", 0.05, 0.3), per_word("n_echoes", 0.05, 0.3)),
        "odd words": (F.when((mean < 2.5) | (mean > 14), -1).when(mean.between(3.5, 10), 1).otherwise(0),
                      per_word("n_odd_words", 0.15, 0.4)),
    }


def base_failed(counts: Column) -> Column:
    """Too short to judge, or mostly made of repeated passages."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


# All rows of votes that the two rules of a kind can give, and their places in a table.
PATTERNS = np.array(list(product((-1, 0, 1), repeat=2)))
# Belief before any data: how common a kind of junk is, and how a rule votes
# (bad, abstains, good) on junk of its kind and on all other texts.
JUNK_SHARE = 0.01
ON_JUNK = np.array([0.8, 0.1, 0.1])
ON_OTHERS = np.array([0.01, 0.14, 0.85])
# How much belief counts against data, each as a share of the documents it is
# about: that rules recognise junk of their kind is nearly taken as given, how
# often they misfire is not. No share depends on the size of the table.
FIRM, LOOSE = 9.0, 0.01


def fit_votes(weights: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability that a document is free of one kind of junk, for each of PATTERNS.

    ``weights`` says how many documents have each pattern. By
    expectation-maximisation, a text is junk of this kind or not, and each rule
    errs on its own given that. So a rule that votes bad alone on many documents
    is taken to misfire there, unless the other rule often joins it.
    """
    votes = (PATTERNS[:, :, None] == np.array([-1, 0, 1])).astype(float)
    shares = weights / max(1.0, weights.sum())
    share, on_junk, on_others = JUNK_SHARE, np.array([ON_JUNK] * 2), np.array([ON_OTHERS] * 2)
    for _ in range(steps):
        junk = share * (votes * on_junk).sum(axis=2).prod(axis=1)
        others = (1 - share) * (votes * on_others).sum(axis=2).prod(axis=1)
        bad = shares * junk / (junk + others)
        fine = shares - bad
        share = (bad.sum() + LOOSE * JUNK_SHARE) / (shares.sum() + LOOSE)
        firm = FIRM * bad.sum() + 1e-9
        on_junk = (np.tensordot(bad, votes, 1) + firm * ON_JUNK) / (bad.sum() + firm)
        on_others = (np.tensordot(fine, votes, 1) + LOOSE * ON_OTHERS) / (fine.sum() + LOOSE)
    return others / (junk + others)


def learn_votes(counted: DataFrame, counts: str = "counts") -> dict[str, np.ndarray]:
    """Fit each kind's rules over every document that passes the base rules.

    Only the counts of vote patterns reach the driver, nine for each kind,
    whatever the corpus.
    """
    kinds = rule_votes(F.col(counts))
    places = F.array(*[F.struct(F.lit(i).alias("kind"), _place(pair).alias("place"))
                       for i, pair in enumerate(kinds.values())])
    rows = counted.where(~base_failed(F.col(counts))).select(F.inline(places)).groupBy("kind", "place").count().collect()
    weights = np.zeros((len(kinds), len(PATTERNS)))
    for kind, place, count in rows:
        weights[kind, place] = count
    return {name: fit_votes(w) for name, w in zip(kinds, weights, strict=True)}


def _place(pair: tuple[Column, Column]) -> Column:
    """Where the two votes stand among PATTERNS."""
    return (pair[0] + 1) * 3 + pair[1] + 1


def judge(counted: DataFrame, model: dict[str, np.ndarray], counts: str = "counts") -> tuple[Column, Column]:
    """(probability of good, kept) for rows with a counts column."""
    good = reduce(mul, [F.element_at(F.array(*[F.lit(float(p)) for p in model[kind]]), _place(pair) + 1)
                        for kind, pair in rule_votes(F.col(counts)).items()])
    return good, ~base_failed(F.col(counts)) & (good >= 0.5)


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its counts, posterior probability of being good, and verdict.

    A null or empty text has no words and is not kept. Repeated rows are judged
    alike. An empty table gives an empty result.
    """
    counted = stored(with_counts(docs.select(F.col(id_column).alias("doc_id"),
                                             F.col(text).alias("text")))
                     .select("doc_id", "counts"), "quality-counts")
    good, kept = judge(counted, learn_votes(counted))
    return counted.select("doc_id", "counts.*", good.alias("p_good"),
                          base_failed(F.col("counts")).alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns unchanged.

    Null and empty texts go; repeated rows stay or go together.
    """
    counts = stored(with_counts(docs.select(F.col(text).alias("text"))).select("counts"),
                    "quality-counts")
    model = learn_votes(counts)
    name = free_name(docs, "counts")
    counted = with_counts(docs, text, name)
    return counted.where(judge(counted, model, name)[1]).drop(name)
