import re

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, documents, odd_texts, words
from voteleague.llm.benchmark_overlap import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def text_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def windows(words, size):
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def compared_word_by_word(texts, items, size=10):
    """(n_words, shared word positions, sorted item ids) of every text."""
    found = {}
    for item, text in items:
        own = text_words(text)
        for window in windows(own, min(size, len(own))) if own else []:
            found.setdefault(window, set()).add(item)
    for text in texts:
        own, hit, names = text_words(text), set(), set()
        for length in {len(w) for w in found}:
            for i, window in enumerate(windows(own, length)):
                if window in found:
                    hit.update(range(i, i + length))
                    names |= found[window]
        yield len(own), hit, sorted(str(n) for n in names if n is not None)


def cases():
    """Made-up items and documents: whole and cut passages, changed case, short and odd items."""
    rng = np.random.default_rng(0)
    passages = [words(rng, 40) for _ in range(6)]
    items = [*enumerate(passages), (20, passages[0]), (21, "Été 12 x"), (22, "once"), (23, None), (24, " ,. "),
             (None, passages[5]), (2, passages[3]), (2, passages[2])]
    plain = [words(rng, 200) for _ in range(4)]
    texts = [*odd_texts(), *plain, *plain, passages[5], passages[0].upper().replace(" ", ", "), "ÉTÉ 12 x, été 12 X.",
             " ".join(passages[1].split()[:9]), " ".join(passages[1].split()[:10]),
             plain[0] + "\n" + passages[2] + " " + " ".join(passages[4].split()[7:25]) + " once",
             " ".join(passages[3].split()[:15] + ["between"] + passages[3].split()[15:]), passages[0] * 50]
    return texts, items


@pytest.mark.parametrize("size, group", [(10, 5), (4, 4), (12, 1)])
def test_every_shared_window_is_found(spark, size, group):
    texts, items = cases()
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as key", "2 as name")
    found = benchmark_overlap(documents(spark, texts), bench, window=size, group=group).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(texts)
    for i, (n_words, hit, names) in enumerate(compared_word_by_word(texts, items, size)):
        spans = {p for s in got[i].spans or [] for p in range(s.start, s.stop)}
        assert (got[i].n_words, got[i].n_hit, spans, got[i]["items"] or []) == (n_words, len(hit), hit, names)


def test_repeated_documents_and_empty_tables(spark):
    texts, items = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    twice = spark.createDataFrame([(1, texts[-1], "en", "a", 1, "x")] * 2 + [(None, texts[-1], "en", "a", 1, "x")], SCHEMA)
    rows = benchmark_overlap(twice, bench).collect()
    assert len(rows) == 3 and len({(r.n_hit, *r["items"]) for r in rows}) == 1
    assert benchmark_overlap(documents(spark, []), bench).count() == 0
    assert [r.n_hit for r in benchmark_overlap(documents(spark, texts[:5]), bench.limit(0)).collect()] == [0] * 5
