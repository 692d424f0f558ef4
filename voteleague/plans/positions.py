"""Points by playlist position and the trend lines fitted through them.

A track's position is its rank by URI among the voted tracks of a round
name, so an unvoted track moves later ones up; totals are sums, so positions
few rounds reach score low.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.functions import song_label
from voteleague.operators.fit import fitted_with_error, line_fit
from voteleague.operators.ranking import number_rows_spread
from voteleague.operators.votes import scope_keys, vote_totals
from voteleague.session import checkpoint_root
from voteleague.sources.league import League, season_filter

BOOTSTRAP_RESAMPLES = 1000
# Resampled values are worked out so many at a time.
VALUES_AT_ONCE = 1 << 20


def position_votes(lg: League, vote_scope: str = "track") -> DataFrame:
    """Total points per playlist position in each season.

    Votes match submissions by track in any round of the season, or with
    ``vote_scope="round"`` in their own round only. Groups of
    (round name, label, URI) are numbered within the round name by URI, then
    label; ``votes`` sums the group scores at each position.
    """
    keys = list(scope_keys(vote_scope))
    totals = vote_totals(lg.votes, keys)
    rounds = lg.rounds.select("season", "round_id", F.col("name").alias("round"))
    subs = lg.submissions.select("season", "round_id", "track_uri",
                                 song_label(sep=" ").alias("label"))
    groups = (subs.join(rounds, ["season", "round_id"]).join(totals, keys)
              .groupBy("season", "round", "label", "track_uri")
              .agg(F.sum("points").alias("score")))
    numbered = number_rows_spread(groups, ["season", "round"],
                                  [F.asc("track_uri"), F.asc_nulls_last("label")],
                                  name="position")
    return numbered.groupBy("season", "position").agg(F.sum("score").alias("votes"))


def cross_season_position_votes(lg: League,
                                seasons: Iterable[int] | None = None) -> DataFrame:
    """Position totals of the chosen seasons, computed together and tagged by season.

    Seasons never mix, so adding one leaves the others' rows unchanged.
    """
    if seasons is not None:
        keep = season_filter(seasons)
        lg = lg.replace(**{t: lg.table(t).where(keep)
                           for t in ("rounds", "submissions", "votes")})
    return position_votes(lg).select("season", "position", "votes")


def position_trend(lg: League) -> DataFrame:
    """The least-squares line of points on position per season, with fitted values.

    ``fit_se`` is the standard error of the fitted mean at each position.
    """
    pv = position_votes(lg)
    fit = line_fit(pv, ["season"], "position", "votes")
    out = fitted_with_error(pv.join(fit, ["season"], "left"), "position")
    return out.select("season", "position", "votes", "fitted", "fit_se")


def cross_season_trend(lg: League, seasons: Iterable[int] | None = None) -> DataFrame:
    """One least-squares line of position total on position per season."""
    pv = cross_season_position_votes(lg, seasons)
    fit = line_fit(pv, ["season"], "position", "votes")
    return fit.select("season", "slope", "intercept", "n")


def position_trend_band(lg: League, resamples: int = BOOTSTRAP_RESAMPLES,
                        seed: int = 0) -> DataFrame:
    """A bootstrapped 95% band around each season's position trend line.

    Each resample draws a season's n points with replacement; the draw is a
    hash of (season, resample, draw, seed), so a recomputed task draws the
    same points. A resample whose positions are all equal takes the
    minimum-norm least-squares solution, as a pseudo-inverse fit does. The
    band is the 2.5th and 97.5th percentile of the resampled fitted values.

    A season's totals, one row per position, are resampled in the task that
    holds them; neither draws nor resampled lines are shuffled or broadcast.
    """
    # Read for the fit and for the band: written once.
    checkpoint_root(lg.votes.sparkSession)
    pv = position_votes(lg).checkpoint(eager=True)
    fit = line_fit(pv, ["season"], "position", "votes").where((F.col("n") >= 3) & (F.col("sxx") > 0))
    fitted = fitted_with_error(pv.join(fit, ["season"]), "position")
    return fitted.select("season", "position", F.col("votes").cast("double"), "fitted").groupBy("season").applyInPandas(
        _resampled_band(resamples, seed), "season int, position int, fitted double, lower double, upper double")


def _integer_hash() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that travels with the task, so workers need not have this package."""
    def hashed(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """The 64-bit xxHash of 32-bit integers, as the SQL function ``xxhash64`` gives it."""
        p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                                 0x27D4EB2F165667C5))
        h = (seeds + (p5 + np.uint64(4))) ^ (values.astype(np.uint64) & np.uint64(0xFFFFFFFF)) * p1
        h = (h << np.uint64(23) | h >> np.uint64(41)) * p2 + p3
        h = (h ^ h >> np.uint64(33)) * p2
        h = (h ^ h >> np.uint64(29)) * p3
        return h ^ h >> np.uint64(32)

    return hashed


def _resampled_band(resamples: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    hashed = _integer_hash()

    def band(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position", ignore_index=True)
        points = rows[rows["votes"].notna()]
        x, y = points["position"].to_numpy(np.float64), points["votes"].to_numpy()
        season = hashed(rows["season"].to_numpy()[:1], np.array([42], np.uint64))
        draws = np.arange(1, len(x) + 1)
        intercepts, slopes = np.empty(resamples), np.empty(resamples)
        at_once = max(1, VALUES_AT_ONCE // len(x))
        for start in range(0, resamples, at_once):
            some = slice(start, min(start + at_once, resamples))
            drawn = hashed(np.array([seed]), hashed(draws, hashed(np.arange(start, some.stop), season)[:, None]))
            drawn = drawn.view(np.int64) % len(x)
            xs, ys = x[drawn], y[drawn]
            mean_x, mean_y = xs.mean(axis=1), ys.mean(axis=1)
            xs -= mean_x[:, None]
            sxx, sxy = (xs * xs).sum(axis=1), (xs * ys).sum(axis=1)
            # With every drawn position equal to c the pseudo-inverse solution is the
            # shortest (intercept, slope) with intercept + slope * c = mean votes.
            flat = sxx == 0
            slopes[some] = np.where(flat, mean_y * mean_x / (1 + mean_x * mean_x), sxy / np.where(flat, 1, sxx))
            intercepts[some] = np.where(flat, mean_y / (1 + mean_x * mean_x), mean_y - slopes[some] * mean_x)
        places = rows["position"].to_numpy(np.float64)
        bounds = np.empty((2, len(places)))
        at_once = max(1, VALUES_AT_ONCE // resamples)
        for start in range(0, len(places), at_once):
            some = slice(start, start + at_once)
            bounds[:, some] = np.percentile(intercepts + slopes * places[some, None], [2.5, 97.5], axis=1)
        fitted = rows["fitted"].to_numpy()
        return rows[["season", "position", "fitted"]].assign(
            lower=np.minimum(bounds[0], fitted), upper=np.maximum(bounds[1], fitted))

    return band


# DuckDB statements stating what each report returns.
_POSITION_CTE = """
groups AS (
  SELECT s.season, r.name AS round, concat(s.artists, ' ', s.title) AS label, s.track_uri,
         sum(v.points) AS score
  FROM submissions s
  JOIN rounds r ON r.season = s.season AND r.round_id = s.round_id
  JOIN votes v ON v.season = s.season AND v.track_uri = s.track_uri
  GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season, round ORDER BY track_uri, label) AS position
  FROM groups),
pv AS (
  SELECT season, CAST(position AS INTEGER) AS position, CAST(sum(score) AS BIGINT) AS votes
  FROM numbered GROUP BY ALL),
fit AS (
  SELECT season, count(*) AS n, avg(position) AS avgx, avg(votes) AS avgy,
         regr_sxx(votes, position) AS sxx, regr_syy(votes, position) AS syy,
         regr_sxy(votes, position) AS sxy
  FROM pv WHERE votes IS NOT NULL GROUP BY season)
"""

POSITION_VOTES_SQL = f"WITH {_POSITION_CTE} SELECT season, position, votes FROM pv"
CROSS_SEASON_POSITION_VOTES_SQL = POSITION_VOTES_SQL

POSITION_TREND_SQL = f"""
WITH {_POSITION_CTE},
line AS (
  SELECT *,
         CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
         CASE WHEN n >= 3 AND sxx > 0 THEN greatest(0, syy - sxy * sxy / sxx) / (n - 2) END AS s2
  FROM fit)
SELECT p.season, p.position, p.votes,
       l.avgy - l.slope * l.avgx + l.slope * p.position AS fitted,
       sqrt(l.s2 * (1.0 / l.n + (p.position - l.avgx) * (p.position - l.avgx) / l.sxx)) AS fit_se
FROM pv p LEFT JOIN line l ON l.season = p.season
"""

CROSS_SEASON_TREND_SQL = f"""
WITH {_POSITION_CTE}
SELECT season,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN avgy - sxy / sxx * avgx END AS intercept,
       n
FROM fit
"""
