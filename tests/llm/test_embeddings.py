import numpy as np
import pytest

from voteleague.llm.hard_negatives import cells_by_bound, hard_negatives
from voteleague.llm.vectors import whole_vectors
from voteleague.llm.whitening import count_below, eigenvectors, largest_eigenvalues, tridiagonal, whiten


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, v int, n int, cell string")


def odd_rows(dims):
    return [(9000, None, 1, 0, 0, ""), (9001, [float("nan")] * dims, 1, 0, 0, ""), (9002, [None] * dims, 1, 0, 0, ""),
            (9003, [], 1, 0, 0, ""), (None, [1.0] * dims, 1, 0, 0, "")]


@pytest.mark.parametrize("values", [[5, 3, 2, 1, 0.5], [4, 4, 4, 1, 0], [1] * 5, [7, 7 - 1e-9, 1e-9, 0, 0], [1e8, 1, 1, 1, 1]])
def test_eigenvectors_of_clustered_and_missing_variance(values):
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(5, 5)))
    matrix = turn @ np.diag(values) @ turn.T
    diagonal, off, reflectors = tridiagonal(matrix)
    assert count_below(diagonal, off, np.array([-1.0, 2e8])).tolist() == [0, 5]
    found = largest_eigenvalues(diagonal, off, 4)
    assert found == pytest.approx(sorted(values, reverse=True)[:4], abs=1e-14 * max(values) * 5)
    axes = eigenvectors(diagonal, off, reflectors, found)
    assert np.abs(axes @ axes.T - np.eye(4)).max() < 1e-12
    assert np.abs(axes @ matrix - found[:, None] * axes).max() < 1e-13 * max(values) * 5


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(i, v.tolist(), None, 0, 0, "") for i, v in enumerate(np.vstack([vectors, np.tile(vectors[0], (200, 1))]))]
    whole = np.floor(256 * vectors).astype(int)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(axis=0)) @ axes / np.sqrt(values)
    got = whiten(whole_vectors(embeddings(spark, rows + odd_rows(6)))).collect()
    assert len(got) == 4 * 500 and {r.n for r in got} == {300}
    for r in got:
        i = r.vec_id if r.vec_id < 300 else 0
        assert abs(r.whitened) == pytest.approx(abs(want[i, -r.component]), abs=1e-9)
        assert r.deviation == ((300 * whole[i] - whole.sum(axis=0)) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_tables_without_variance(spark):
    same = [(i, [1.0, 2.0], 1, 0, 0, "") for i in range(3)]
    assert whiten(whole_vectors(embeddings(spark, same))).count() == 0
    assert whiten(whole_vectors(embeddings(spark, []))).count() == 0
    line = whiten(whole_vectors(embeddings(spark, [*same, (5, [2.0, 4.0], 1, 0, 0, "")]))).collect()
    assert [r.component for r in line] == [1] * 4 and all(r.explained == pytest.approx(1) for r in line)
    huge = whiten(whole_vectors(embeddings(spark, [(1, [1e8], 1, 0, 0, ""), (2, [-1e8], 1, 0, 0, "")]))).collect()
    assert [r.deviation for r in huge] == [None, None]


def test_vectors_of_different_lengths_raise_an_error(spark):
    with pytest.raises(ValueError, match="from 1 to 2 components"):
        whole_vectors(embeddings(spark, [(1, [1.0], 1, 0, 0, ""), (2, [1.0, 2.0], 1, 0, 0, "")]))


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(2)
    first, second = rng.integers(0, 9, 7).astype(float), rng.integers(0, 9, 5).astype(float)
    found = list(cells_by_bound(first, second))
    assert len({(i, j) for _, i, j in found}) == 35
    assert [b for b, _, _ in found] == sorted((a + b for a in first for b in second), reverse=True)


def mined_by_comparing_all(ids, vectors, labels, every):
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            near = [x for x in order[labels[order] != labels[a]] if 80 * scores[p] <= 100 * scores[x] <= 100 * scores[p]]
            for rank, x in enumerate(near[:5]):
                yield ids[a], ids[p], rank + 1, ids[x], scores[p], scores[x]


@pytest.mark.parametrize("dims", [1, 8])
def test_hard_negatives_match_a_comparison_of_all_rows(spark, dims):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, dims))
    vectors = np.vstack([centres[rng.integers(0, 6, 2500)] + 0.3 * rng.normal(size=(2500, dims)),
                         np.tile(centres[0], (1200, 1)), np.zeros((40, dims))])
    ids, labels = rng.permutation(len(vectors)), rng.integers(0, 4, len(vectors))
    labels[ids == 50] = 99  # an anchor without positives
    rows = [(int(i), v.tolist(), int(lab), 0, 0, "") for i, v, lab in zip(ids, vectors, labels, strict=True)]
    frame = embeddings(spark, rows + rows[:5] + odd_rows(dims) + [(8050, [1.0] * dims, None, 0, 0, "")])
    want = sorted(tuple(map(int, r)) for r in mined_by_comparing_all(ids, np.floor(256 * vectors).astype(int), labels, 50))
    found = hard_negatives(whole_vectors(frame, keep=["label"]), every=50)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives(whole_vectors(embeddings(spark, []), keep=["label"])).count() == 0
