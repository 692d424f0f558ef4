"""Word-cloud terms against a plain-Python version; the wide grid; the report refresh."""

import math
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.league_rows import golden_league
from voteleague import League
from voteleague.plans import text, voting

# Made-up comments: repeated pairs, case variants, plurals, digits and a stop word.
COMMENTS = [
    "Great song, great chorus!", "great chorus again", "Great Chorus", "cats and cat",
    "bass bass bass", "The bassline rocks", "the bassline rocks 2024", "love it",
    "love it love it", "Love it", "dogs dog Dogs", "ok", "it's the song of the year",
    "the year of the cat", "great chorus", "new york new york", "New York",
]


def _fold(counts):
    by_key = {}
    for word, n in counts.items():
        by_key.setdefault(word.lower(), Counter())[word] += n
    term = {k: min(v.items(), key=lambda kv: (-kv[1], kv[0]))[0] for k, v in by_key.items()}
    total = {k: sum(v.values()) for k, v in by_key.items()}
    into = {k: (k[:-1] if k.endswith("s") and not k.endswith("ss") and len(k) > 1
                and k[:-1] in total else k) for k in total}
    merged = Counter()
    for k, n in total.items():
        merged[into[k]] += n
    return merged, {k: term[k] for k in merged}, into


def brute_force(comments, stopwords=("song",), k=200, threshold=30.0):
    stops = {s.lower() for s in stopwords}
    unigrams, bigrams = Counter(), Counter()
    for c in comments:
        if len(c) < 3:
            continue
        toks = [t for t in re.findall(r"[A-Za-z0-9]+", c) if not t.isdigit()]
        for a, b in zip(toks, toks[1:]):
            if a.lower() not in stops and b.lower() not in stops:
                bigrams[f"{a} {b}"] += 1
        for t in toks:
            if t.lower() not in stops:
                unigrams[t] += 1
    n = sum(unigrams.values())
    words, word_term, into = _fold(unigrams)
    pairs, pair_term, _ = _fold(bigrams)

    def spread(*counts):
        return sum(c * math.log(c) for c in counts if c > 0)

    out = {word_term[w]: c for w, c in words.items()}
    for key, c12 in pairs.items():
        w1, w2 = key.split(" ")
        k1, k2 = into[w1], into[w2]
        c1, c2 = words[k1], words[k2]
        score = 2 * (spread(c12, c1 - c12, c2 - c12, n - c1 - c2 + c12) + spread(n)
                     - spread(c1, n - c1) - spread(c2, n - c2))
        if score > threshold:
            out[word_term[k1]] -= c12
            out[word_term[k2]] -= c12
            out[pair_term[key]] = c12
    kept = sorted(((t, c) for t, c in out.items() if c > 0), key=lambda tc: (-tc[1], tc[0]))[:k]
    top = kept[0][1] if kept else 1
    return [(t, c, c / top) for t, c in kept]


@pytest.mark.parametrize("threshold", [30.0, 2.0, 0.5])
def test_collocations_match_plain_python(spark, threshold):
    df = spark.createDataFrame([(1, c) for c in COMMENTS], "season int, comment string")
    got = sorted((r["term"], r["cnt"], round(r["weight"], 9)) for r in
                 text.collocation_terms(df, threshold=threshold).collect())
    want = sorted((t, c, round(w, 9)) for t, c, w in brute_force(COMMENTS, threshold=threshold))
    assert got == want


def test_wide_grid_matches_long_grid(spark):
    lg = League.read(spark, os.path.join(data_root(), "sf0.01"))
    season = 101
    wide = voting.voter_submitter_matrix_wide(lg, season)
    long = {(r["voter"], r["submitter"]): r["points"] for r in
            voting.voter_submitter_matrix(lg).where(F.col("season") == season).collect()}
    names = [c for c in wide.columns if c not in ("season", "voter")]
    assert set(names) == {s for _, s in long}
    for row in wide.collect():
        for name in names:
            assert row[name] == long[(row["voter"], name)]


def test_wide_grid_needs_only_pairs_joined_by_a_vote(spark, monkeypatch):
    def every_pair(*_args, **_kwargs):
        raise AssertionError("every voter was paired with every submitter")

    monkeypatch.setattr(voting, "zero_filled", every_pair)
    rows = {r["voter"]: r.asDict() for r in voting.voter_submitter_matrix_wide(golden_league(spark), 1).collect()}
    assert rows == {
        "Ada": {"season": 1, "voter": "Ada", "Ada": 0, "Bo": -1, "Cy": 3},
        "Bo": {"season": 1, "voter": "Bo", "Ada": 3, "Bo": 0, "Cy": 2},
        "Cy": {"season": 1, "voter": "Cy", "Ada": 2, "Bo": 1, "Cy": 0},
    }
