"""Sketch-based and resampled reports against exact and brute-force answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from voteleague import League
from voteleague.plans import outcomes, overview, positions


@pytest.fixture(scope="module")
def lg(spark):
    return League.read(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_counts_within_tolerance(lg):
    approx = {r["season"]: r for r in overview.approx_distinct_tracks(lg).collect()}
    subs = lg.submissions.groupBy("season").agg(
        F.countDistinct("track_uri").alias("tracks"),
        F.countDistinct("submitter_id").alias("submitters"))
    votes = lg.votes.groupBy("season").agg(F.countDistinct("voter_id").alias("voters"))
    exact = {r["season"]: r for r in subs.join(votes, ["season"], "full").collect()}
    assert set(approx) == set(exact)
    for season, row in exact.items():
        for col in ("tracks", "submitters", "voters"):
            want = row[col] or 0
            got = approx[season][col]
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want), (season, col, got, want)


def test_quartiles_within_rank_tolerance(lg):
    scores = outcomes.round_scores(lg).where(F.col("score").isNotNull())
    by_season = {}
    for r in scores.select("season", "score").collect():
        by_season.setdefault(r["season"], []).append(r["score"])
    got = {r["season"]: r for r in overview.approx_points_quantiles(lg).collect()}
    assert set(got) == set(by_season)
    for season, values in by_season.items():
        values = sorted(values)
        n = len(values)
        assert got[season]["n"] == n
        slack = max(1, int(0.01 * n))
        for col, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = values[max(0, int(q * n) - slack - 1)]
            hi = values[min(n - 1, int(q * n) + slack)]
            assert lo <= got[season][col] <= hi, (season, col)


def _pinv_fit(x, y):
    design = np.c_[np.ones(len(x)), x]
    return np.linalg.pinv(design).dot(y)


def test_bootstrap_band_close_to_numpy_bootstrap(lg):
    trend = positions.position_trend(lg).collect()
    band = {(r["season"], r["position"]): r for r in positions.position_trend_band(lg).collect()}
    by_season = {}
    for r in trend:
        by_season.setdefault(r["season"], []).append(r)
    rng = np.random.default_rng(11)
    checked = 0
    for season, rows in by_season.items():
        pts = [(r["position"], r["votes"]) for r in rows if r["votes"] is not None]
        if len(pts) < 3:
            continue
        x = np.array([p for p, _ in pts], float)
        y = np.array([v for _, v in pts], float)
        fits = []
        for _ in range(1000):
            idx = rng.integers(0, len(x), len(x))
            fits.append(_pinv_fit(x[idx], y[idx]))
        fits = np.array(fits)
        for r in rows:
            key = (season, r["position"])
            assert key in band
            curve = fits[:, 0] + fits[:, 1] * r["position"]
            lo, hi = np.percentile(curve, [2.5, 97.5])
            got = band[key]
            assert got["lower"] <= got["fitted"] <= got["upper"]
            assert abs(got["lower"] - lo) <= 0.6 * r["fit_se"] + 1e-9
            assert abs(got["upper"] - hi) <= 0.6 * r["fit_se"] + 1e-9
            checked += 1
    assert checked > 0


def test_band_makes_no_rows_of_single_draws(lg):
    assert "explode" not in positions.position_trend_band(lg)._jdf.queryExecution().toString()


def test_draws_are_hashed_as_in_sql(spark):
    row = spark.range(1).select(F.xxhash64(F.lit(-7), F.lit(123456))).first()
    hashed = positions._integer_hash()
    first = hashed(np.array([-7]), np.array([42], np.uint64))
    assert hashed(np.array([123456]), first).view(np.int64)[0] == row[0]
