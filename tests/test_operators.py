"""Building blocks against brute-force versions on small generated rows."""

import contextlib
import io
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from voteleague.operators.fit import fitted_with_error, line_fit
from voteleague.operators.grid import axis_pairs, heavy_keys, zero_filled
from voteleague.operators.ranking import best_row, number_rows, number_rows_spread


def test_spread_numbering_equals_window_with_a_hot_group(spark):
    # One group holds most rows, so it spans many range partitions.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("g"),
        ((F.col("id") * 7919) % 1009).alias("x"),
        F.col("id").alias("y")).repartition(5)
    order = [F.asc("x"), F.desc("y")]
    got = number_rows_spread(df, ["g"], order, num_partitions=6)
    want = number_rows(df, ["g"], order)
    assert got.count() == 3000
    assert got.exceptAll(want).count() == 0


def test_spread_numbering_with_null_group_and_ties(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (None, 2), ("a", 5), ("a", 5)],
                               "g string, x int")
    got = sorted((r["g"] or "", r["x"], r["rank"]) for r in
                 number_rows_spread(df, ["g"], [F.asc("x")], num_partitions=3).collect())
    assert got == [("", 1, 1), ("", 1, 2), ("", 2, 3), ("a", 5, 1), ("a", 5, 2)]


def test_best_row_breaks_ties_in_key_order(spark):
    df = spark.createDataFrame(
        [("r", "b", 5), ("r", "a", 5), ("r", "c", 1), ("s", "z", 2)], "g string, u string, s int")
    got = sorted(tuple(r) for r in best_row(df, ["g"], [-F.col("s"), F.col("u")],
                                            ["u", "s"]).collect())
    assert got == [("r", "a", 5), ("s", "z", 2)]


def test_zero_filled_grid_is_full_product_per_season(spark):
    cells = spark.createDataFrame([(1, "a", 1, 3), (1, "b", 2, 1), (2, "c", 1, 4)],
                                  "season int, name string, points int, cnt bigint")
    grid = zero_filled(cells, cells.select("season", "name").distinct(),
                       cells.select("season", "points").distinct(), "cnt")
    got = sorted(tuple(r) for r in grid.select("season", "name", "points", "cnt").collect())
    assert got == [(1, "a", 1, 3), (1, "a", 2, 0), (1, "b", 1, 0), (1, "b", 2, 1), (2, "c", 1, 4)]


def test_zero_filled_grid_is_not_shuffled(spark):
    names = spark.range(40).selectExpr("cast(id % 1 AS int) AS season", "concat('n', id) AS name")
    points = spark.range(3000).selectExpr("cast(id % 1 AS int) AS season", "cast(id AS int) AS points")
    cells = names.join(points, "season").where("points % 40 = cast(substr(name, 2) AS int)").withColumn("cnt", F.lit(7))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        grid = zero_filled(cells, names, points, "cnt")
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            grid.explain()
        assert "Exchange hashpartitioning(season" in plan.getvalue()
        assert not re.search(r"hashpartitioning\(season#\w+, name#\w+, points#", plan.getvalue())
        row = grid.agg(F.count("*"), F.count_distinct("name", "points"), F.sum("cnt")).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tuple(row) == (120_000, 120_000, 21_000)


def test_line_fit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xs = np.arange(1, 13, dtype=float)
    ys = 3.0 - 0.5 * xs + rng.normal(0, 1, xs.size)
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in zip(xs, ys)],
                               "g int, x double, y double")
    fit = line_fit(df, ["g"], "x", "y")
    row = fitted_with_error(df.join(fit, ["g"]), "x").orderBy("x").collect()
    slope, intercept = np.polyfit(xs, ys, 1)
    resid = ys - (intercept + slope * xs)
    s2 = (resid ** 2).sum() / (xs.size - 2)
    se = np.sqrt(s2 * (1 / xs.size + (xs - xs.mean()) ** 2 / ((xs - xs.mean()) ** 2).sum()))
    assert np.allclose([r["fitted"] for r in row], intercept + slope * xs)
    assert np.allclose([r["fit_se"] for r in row], se)


def test_line_fit_is_null_for_one_point_and_flat_x(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 1.0), (2, 3.0, 5.0)],
                               "g int, x double, y double")
    fits = {r["g"]: r for r in line_fit(df, ["g"], "x", "y").collect()}
    assert fits[1]["slope"] is None and fits[2]["slope"] is None
    assert fits[2]["intercept"] is None and fits[2]["s2"] is None


def test_constant_column_keeps_raw_counts(spark):
    from voteleague.operators.grid import min_max_scaled
    df = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (2, "a", 0), (2, "b", 4)],
                               "points int, name string, cnt bigint")
    got = sorted(tuple(r) for r in min_max_scaled(df, ["points"], "cnt", "scaled")
                 .select("points", "name", "scaled").collect())
    assert got == [(1, "a", 2.0), (1, "b", 2.0), (2, "a", 0.0), (2, "b", 1.0)]


def test_perfect_fit_and_two_points(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (1, 2.0, 5.0), (1, 3.0, 7.0),
                                (2, 1.0, 1.0), (2, 2.0, 4.0)], "g int, x double, y double")
    fit = line_fit(df, ["g"], "x", "y")
    rows = {(r["g"], r["x"]): r for r in fitted_with_error(df.join(fit, ["g"]), "x").collect()}
    assert rows[(1, 2.0)]["fitted"] == pytest.approx(5.0) and rows[(1, 2.0)]["fit_se"] == 0.0
    assert rows[(2, 2.0)]["fitted"] == pytest.approx(4.0) and rows[(2, 2.0)]["fit_se"] is None


def test_only_heavy_keys_are_cut_into_pieces(spark):
    rows = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (2, 2), (3, 0)], "k int, a int")
    cols = spark.createDataFrame([(1, i) for i in range(40)] + [(2, 5), (4, 0)], "k int, b int")
    assert [tuple(r) for r in heavy_keys(rows, cols, ["k"], cells=500).collect()] == [(1, 24)]
    assert heavy_keys(rows, cols, ["k"]).isEmpty()
    want = sorted(tuple(r) for r in rows.join(cols, "k").collect())
    for cells in (1, 500, 1 << 20):
        assert sorted(tuple(r) for r in axis_pairs(rows, cols, ["k"], cells).collect()) == want
