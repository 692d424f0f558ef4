"""Ratings and songs over all leagues, against plain computations on small made-up tables."""

import numpy as np
import pytest

from tests.league_rows import golden_league
from voteleague import League
from voteleague.operators.votes import BY_ROUND, BY_TRACK, vote_totals
from voteleague.plans import ratings
from voteleague.plans.ratings import competitor_ratings
from voteleague.plans.scopes import vote_scope_comparison
from voteleague.plans.songs import song_catalogue

SUBMISSION = "season int, round_id string, track_uri string, submitter_id string"
VOTE = "season int, round_id string, track_uri string, points int"


def solved(entries, pull=10.0):
    """Ratings from the normal equations of all levels and strengths at once."""
    rounds = sorted({e[:2] for e in entries})
    people = sorted({e[3] for e in entries})
    rows = np.zeros((len(entries) + len(people), len(rounds) + len(people)))
    points = np.zeros(len(rows))
    for i, e in enumerate(entries):
        rows[i, [rounds.index(e[:2]), len(rounds) + people.index(e[3])]] = 1
        points[i] = entries[e]
    for j in range(len(people)):
        rows[len(entries) + j, len(rounds) + j] = pull ** 0.5
    strengths = np.linalg.lstsq(rows, points, rcond=None)[0][len(rounds):]
    return dict(zip(people, strengths + np.mean(list(entries.values())), strict=True))


def rated(spark, entries, extra_votes=()):
    subs = [*entries, *list(entries)[:3]]  # repeated rows are one entry
    votes = [(*e[:3], p) for e, p in entries.items() if p] + list(extra_votes)
    lg = League.of(submissions=spark.createDataFrame(subs, SUBMISSION), votes=spark.createDataFrame(votes, VOTE))
    return {r.submitter_id: r for r in competitor_ratings(lg).collect()}


def test_ratings_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(5)
    # One person enters every round; s3 shares nobody with the rest but that person.
    entries = {(s, f"r{r}", f"t{s}-{r}-{p}", f"p{p}"): int(rng.integers(-4, 30)) + 10 * r
               for s in (1, 2, 3) for r in range(4) for p in [0, *rng.choice(np.arange(1, 12), 5, replace=False)]}
    entries[1, "r0", "second song", "p0"] = 7
    entries[4, "alone", "t", "hermit"] = 12
    got = rated(spark, entries, [(1, "r0", "second song", None), (1, "r0", "never submitted", 50)])
    want = solved(entries)
    assert {p: r.rating for p, r in got.items()} == pytest.approx(want, abs=1e-7)
    assert (got["p0"].entries, got["p0"].seasons, got["hermit"].entries) == (13, 3, 1)
    more = rated(spark, {e: p + 100 * (e[:2] == (2, "r1")) for e, p in entries.items()})
    gaps = {p: more[p].rating - got[p].rating for p in got}
    assert max(gaps.values()) - min(gaps.values()) < 1e-7


def test_rating_steps_shuffle_no_ids(spark, monkeypatch):
    seen, step = [], ratings._with_change

    def watched(people, cells, pull):
        seen.append({kind for _, kind in cells.dtypes})
        return step(people, cells, pull)

    monkeypatch.setattr(ratings, "_with_change", watched)
    rated(spark, {(1, "r", f"t{i}", f"p{i}"): i for i in range(4)})
    assert seen and not any("string" in kinds for kinds in seen)


def test_vote_totals_add_up_from_finer_totals(spark):
    rows = [(1, "r1", "t", 2), (1, "r1", "t", None), (1, "r2", "t", 3), (1, "r2", "u", None)]
    votes = spark.createDataFrame(rows, VOTE)
    finer = vote_totals(vote_totals(votes, BY_ROUND), BY_TRACK)
    assert sorted(map(tuple, finer.collect())) == [(1, "t", 5, 2, 3), (1, "u", None, 0, 1)]


def test_ratings_of_no_entries(spark):
    lg = League.of(submissions=spark.createDataFrame([], SUBMISSION), votes=spark.createDataFrame([], VOTE))
    assert competitor_ratings(lg).count() == 0


def test_releases_of_one_song_are_linked(spark):
    rows = [("u5", "Abba", "SOS", 1, "r1"), ("u3", "ABBA", "sos - Remastered 2001", 1, "r2"),
            ("u3", "ABBA", "S.O.S. (Live) - 1979", 2, "r1"), ("u9", "abba", "s.o.s.", 2, "r1"),
            ("u1", None, "SOS", 1, "r1"), ("u2", "Abba", " (Intro)", 1, "r1"), ("u4", "Abba", " - Intro", 1, "r1"),
            ("u6", "Abba", "SOS ", 1, "r1"), ("u5", "Abba", "SOS", 1, "r1")]
    subs = spark.createDataFrame(rows, "track_uri string, artists string, title string, season int, round_id string")
    got = sorted(map(tuple, song_catalogue(League.of(submissions=subs)).collect()))
    alone = [(u, u, 1, 1) for u in ("u1", "u2", "u4", "u6")]
    assert got == sorted([("u3", "u3", 3, 3), ("u5", "u3", 3, 3), ("u9", "u3", 3, 3), *alone])


def test_vote_scopes_differ_only_through_the_track_submitted_twice(spark):
    lg = golden_league(spark)
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in vote_scope_comparison(lg).collect()}
    assert got["leaderboard", "Ada", None] == (4, 5)
    assert got["leaderboard", "Bo", None] == (5, 0)
    once = lg.submissions.where("not (round_id = 'r2' and track_uri = 't1')")
    votes = lg.votes.where("not (round_id = 'r2' and track_uri = 't1')")
    assert vote_scope_comparison(lg.replace(submissions=once, votes=votes)).where(
        "not (by_track <=> by_round)").isEmpty()
