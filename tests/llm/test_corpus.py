import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, words
from voteleague.llm import language_id, mixing, packing, quality_model, quality_rules, url_rules
from voteleague.llm import token_files, vector_search
from voteleague.llm.tokens import tokenizer_json
from voteleague.llm.vectors import whole_vectors
from voteleague.session import checkpoint_root, work_dir


def prose(rng, n, endings):
    return " ".join("".join(rng.choice(endings, rng.integers(2, 4))) for _ in range(n))


EN, FR = ["th", "ing", "er", "on", "and"], ["eau", "que", "é", "ou", "ment"]


def test_quality_rules_reject_junk_and_keep_prose(spark):
    rng = np.random.default_rng(0)
    good = [prose(rng, 60, EN) for _ in range(80)]
    bad = [t.replace(" ", "### ") for t in good[:6]] + ["The " * 60, "too short"]
    docs = documents(spark, [*good, *bad, None, ""])
    rows = sorted(quality_rules.quality_verdicts(docs).collect())
    assert [r.kept for r in rows] == [True] * 80 + [False] * 10
    assert quality_rules.keep_good(docs).schema == docs.schema
    assert quality_rules.keep_good(docs).count() == 80


def chances_of_good(documents, kinds):
    """Of a clean document, then of one of each sort of document (share of all, rules voting bad).

    Rules 2k and 2k + 1 are about the same kind of junk.
    """
    rows = np.array([[-1 if rule in broken else 1 for rule in range(6)] for _, broken in [(0, ()), *kinds]])
    shares = [share for share, _ in kinds]
    counts = documents * np.array([1 - sum(shares), *shares])
    good = np.ones(len(rows))
    for pair in (rows[:, :2], rows[:, 2:4], rows[:, 4:]):
        place = (pair[:, 0] + 1) * 3 + pair[:, 1] + 1
        good *= quality_rules.fit_votes(np.bincount(place, counts, 9))[place]
    return good


SIZES = pytest.mark.parametrize("documents", [1_000, 100_000, 10_000_000])


@SIZES
@pytest.mark.parametrize("kinds", [[(0.076, [0, 1]), (0.05, [2, 3])], [(0.33, [0, 1]), (0.02, [2, 3])],
                                   [(0.07, [0, 1]), (0.05, [2, 3]), (0.03, [4, 5])]])
def test_separate_kinds_of_junk_leave_clean_documents_good(documents, kinds):
    clean, *junk = chances_of_good(documents, kinds)
    assert clean > 0.9 and max(junk) < 0.5


@pytest.mark.parametrize("common", [[0, 1], [0, 1, 2, 3, 4, 5]])
def test_rare_junk_is_rejected_at_every_table_size(common):
    rare = [chances_of_good(documents, [(0.076, common), (0.001, [4, 5])])[2]
            for documents in (1_000, 10_000, 100_000, 10_000_000)]
    assert max(rare) < 0.5 and max(rare) - min(rare) < 0.01


@SIZES
@pytest.mark.parametrize("share", [0.02, 0.05, 0.3, 0.6])
def test_a_rule_that_misfires_alone_is_not_believed(documents, share):
    alone, junk, together = chances_of_good(documents, [(share, [0]), (0.05, [2, 3]), (0.03, [0, 1])])[1:]
    assert alone > 0.5 and junk < 0.5 and together < 0.5


def test_counts_behind_the_second_rules():
    counts = quality_rules.text_counts(pa.array(["A #a AB! Ünicode? $ ab ab ab", None, "incomprehensibilities x"]))
    got = [[int(v) for v in counts[c]] for c in ("n_symbol_words", "n_mark_words", "n_upper_words", "n_odd_words", "n_echoes")]
    assert got == [[2, 0, 0], [2, 0, 0], [2, 0, 0], [2, 0, 2], [1, 0, 0]]


def test_quality_counts(spark):
    line = "a b c d e f g h"
    row = quality_rules.quality_verdicts(documents(spark, [f"{line}\n{line}\n \n é# x"])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (18, 19, 1, 1, 16)


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = ["http://A.Example.net/en/1?x", "https://other.net/en/", "http://example.net", "http://notnet/en/",
            None, "example.net/en/", "http://example.net/en#/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in sorted(url_rules.judge_urls(pages, rules).collect())]
    assert got == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("other.net", "/en/", "net/", "block"),
                   ("example.net", "", None, "allow"), ("notnet", "/en/", None, "allow"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("example.net", "/en", "net/", "block")]


def test_source_targets_respect_caps_and_shares(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, None: 500}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert sum(target.values()) == pytest.approx(1.5 * 2510)
    assert target["a"] == 20 and target[None] == 1000
    assert target["b"] / target["c"] == pytest.approx(2 / 1) or target["b"] == 2000
    # The first and the last source reach their caps at the same level.
    for last in ("d", None):
        tied = spark.createDataFrame([("a", 1000), ("b", 1), ("c", 1), (last, 1000)], frame.schema)
        target = {r.source: r.target for r in mixing.source_targets(tied).collect()}
        assert target == pytest.approx({"a": 1499.5, "b": 2, "c": 2, last: 1499.5})


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "abc"[i % 3] if i % 7 else None, int(rng.integers(0, 40))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").selectExpr("*", "1.0 weight")
    mixed = mixing.mix_sources(docs).collect()
    for source in ("a", "b", "c", None):
        mine = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 40
    assert all(r.taken <= 2 * r.size for r in mixed)
    assert sorted(mixing.mix_sources(docs).collect(), key=str) == sorted(mixed, key=str)


def test_packing_is_gapless_and_tight(spark):
    texts = odd_texts()
    rows = packing.pack_documents(documents(spark, texts), tokenizer_json("word_bpe_49k.json"), capacity=128).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            assert r.start == 128 * r.piece
            part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert zlib.crc32(part) == r.ids_crc32 and r.length == min(128, len(ids) - r.start)
    sequences = {r.sequence_id for r in rows}
    for s in sequences:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 128
    assert 128 * len(sequences) <= 1.05 * sum(r.length for r in rows)


def test_token_file_round_trip(spark):
    texts = odd_texts()
    checkpoint_root(spark)
    path, definition = work_dir(spark, "tokens"), tokenizer_json("byte_bpe_50k.json")
    token_files.write_tokens(documents(spark, texts), path, definition, end_id=2)
    want = [Tokenizer.from_str(definition).encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    rows, start = sorted(token_files.read_documents(spark, path).collect()), 0
    for row, ids in zip(rows, want, strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_tokens(spark, path, 4, 10, 5) == want[4][10:15]


def test_addressable_codes_give_any_id():
    ids = np.random.default_rng(0).integers(0, 2**26, 3000).astype("u4")
    codes = token_files.AddressableCodes.encode(ids)
    assert (codes.all() == ids).all() and [codes[i] for i in range(3000)] == ids.tolist()
    assert len(token_files.AddressableCodes.encode(ids[:0])) == 0


def test_language_and_quality_models_on_held_out_rows(spark):
    rng = np.random.default_rng(2)
    texts = [prose(rng, 40, FR if i % 2 else EN) + (" ###" * 20 if i % 5 == 0 else "") for i in range(300)]
    rows = [(i, t, "fr" if i % 2 else "en") for i, t in enumerate(texts)] + [(300, None, "en"), (301, "12 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = sorted(language_id.identify_languages(docs).collect())
    held = [r for r in found[:300] if r.held_out]
    assert held and all(r.lang_pred == ("fr" if r.doc_id % 2 else "en") for r in held)
    assert [r.lang_pred for r in found[300:]] == ["und", "und"]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    scored = sorted(quality_model.score_quality(docs, labels).collect())
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == (r.doc_id % 5 > 0) for r in scored[:300] if r.held_out]) > 0.95


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(400, 8)), np.tile(rng.normal(size=8), (100, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (502, [float("nan")] * 8), (503, [None] * 8), (10, vectors[10].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    got = vector_search.top_inner_products(whole_vectors(frame), every=50)
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("dims", [1, 3])
def test_vector_search_with_negative_scores_only_nearby(spark, dims):
    vectors = np.random.default_rng(7).integers(-50, 50, (60, dims))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    scores = vectors @ vectors.T
    want = [(q, r + 1, i, scores[q, i]) for q in range(60)
            for r, i in enumerate([i for i in np.lexsort((np.arange(60), -scores[q])) if i != q][:5])]
    assert sorted(map(tuple, vector_search.top_inner_products(frame, every=1).collect())) == want


def test_queries_skip_rings_out_of_reach():
    rng = np.random.default_rng(6)
    pivot, others = rng.normal(size=3), rng.normal(size=(600, 3))
    away = np.sort(np.linalg.norm(others - pivot, axis=1)).reshape(20, 30)  # 20 rings
    queries, radius = rng.normal(size=(50, 3)), rng.uniform(0.05, 0.5, 50)
    apart = np.linalg.norm(queries - pivot, axis=1)
    found = vector_search.rings_in_reach(apart[:, None], radius, away[:, 0], away[:, -1])
    ring = np.searchsorted(away[:, -1], np.linalg.norm(others - pivot, axis=1))
    close = np.linalg.norm(queries[:, None] - others, axis=2) <= radius[:, None]
    assert all(found[q, ring[v]] for q, v in zip(*np.nonzero(close), strict=True))
    assert 0 < found.mean() < 0.6


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert quality_rules.keep_good(none).count() == quality_rules.quality_verdicts(none).count() == 0
    assert mixing.source_mix(none).count() == mixing.mixed_documents(none).count() == 0
    assert packing.pack_documents(none, tokenizer_json("word_bpe_49k.json")).count() == 0
    assert language_id.identify_languages(none).count() == quality_model.score_quality(none, labels).count() == 0
    assert vector_search.top_inner_products(whole_vectors(vectors), every=50).count() == 0


def test_mixed_documents_repeat_whole_rows(spark):
    rng = np.random.default_rng(4)
    docs = documents(spark, [words(rng, 30) for _ in range(40)]).selectExpr(
        "*", "1 as _source", "2 as whole", "3 as last", "4 as size", "5 as wait", "6 as weight", "7 as col")
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - 1.5 * 40 * 30) <= 30
