import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts, words
from voteleague.llm import repeated_passages
from voteleague.llm.components import connected_components
from voteleague.llm.near_duplicates import near_duplicates, one_per_group
from voteleague.llm.repeated_passages import removal_digests, without_repeats


def shingles(text, k):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def components(texts, k):
    sets = [shingles(t, k) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def family(seed, members):
    """Copies of one text with growing numbers of changed words; some share their changes."""
    rng = np.random.default_rng(seed)
    base = words(rng, 150, 5000).split()
    out = []
    for m in range(members):
        text = list(base)
        for at in rng.choice(150, m % 9, replace=False):
            text[at] = f"new{m // 3 if m % 2 else m}x{at}"
        out.append(" ".join(text))
    return out


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts() + family(1, 40) + family(2, 25)
    got = sorted(near_duplicates(documents(spark, texts), words=4).collect())
    assert [(r.n_shingles, r.component_id) for r in got] == components(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_per_group_keeps_columns_with_repeated_and_missing_ids(spark):
    texts = ["a b c d e f g"] * 3 + [None, "x y z u v w"]
    docs = documents(spark, texts, [7, 7, None, 7, None])
    kept = one_per_group(docs)
    assert kept.schema == docs.schema
    assert sorted(r.text or "" for r in kept.collect()) == ["", "a b c d e f g", "x y z u v w"]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def digests(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        left = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return out


def spliced(seed, n):
    """Texts put together from parts of the same few passages."""
    rng = np.random.default_rng(seed)
    passages = ["".join(rng.choice(list("abé "), 300)) for _ in range(5)]
    out = []
    for _ in range(n):
        text = ""
        for _ in range(rng.integers(1, 4)):
            a = rng.integers(0, 200)
            text += "".join(rng.choice(list("xyz"), rng.integers(0, 50)))
            text += passages[rng.integers(5)][a:rng.integers(a + 20, 301)]
        out.append(text)
    return out


@pytest.mark.parametrize("together", [200, 1])
def test_removed_passages_match_all_windows(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", together)
    texts = odd_texts()[:12] + spliced(3, 80)
    got = [tuple(r)[1:] for r in sorted(removal_digests(documents(spark, texts), 64).collect())]
    assert got == digests(texts, 64)


def test_repeats_leave_valid_text_and_all_columns(spark):
    shared = "é" * 60
    docs = documents(spark, ["start " + shared + "x end", "y" + shared + "z", None, shared, shared])
    left = without_repeats(docs, 50)
    assert left.schema == docs.schema
    assert {r.doc_id: r.text for r in left.collect()} == {0: "start x end", 1: "yz", 2: ""}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates(none).count() == one_per_group(none).count() == 0
    assert removal_digests(none).count() == without_repeats(none).count() == 0
