"""Seasons linked by shared competitors, and tracks liked by the same voters."""

import datetime as dt
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from voteleague import League
from voteleague.plans.leagues import season_leagues
from voteleague.plans.similarity import also_liked_tracks


def league_of_rosters(spark, rosters, starts):
    """Made-up rosters by season, and the day each season starts."""
    people = [(f"c{c}", "x", s) for s, roster in rosters.items() for c in roster]
    rounds = [(dt.datetime(2020, 1, 1) + dt.timedelta(days=day), s) for s, day in starts.items()]
    return League.of(competitors=spark.createDataFrame(people + people[:3], "competitor_id string, name string, season int"),
                     rounds=spark.createDataFrame(rounds + [(rounds[0][0] + dt.timedelta(days=1), rounds[0][1])],
                                                  "created timestamp, season int"))


def test_a_chain_of_forty_seasons_is_one_league(spark):
    # Every season replaces two of eight people; numbers don't follow time.
    number = {place: (7 * place) % 41 for place in range(1, 41)}
    lg = league_of_rosters(spark, {number[p]: range(2 * p, 2 * p + 8) for p in number}, {number[p]: p for p in number})
    found = {r.season: r for r in season_leagues(lg).collect()}
    for place, season in number.items():
        want = (number[place - 1], pytest.approx(6 / 10)) if place > 1 else (None, None)
        assert (found[season].previous_season, found[season].overlap) == want
        assert (found[season].league, found[season].number) == (number[1], place)


def test_forks_ties_and_seasons_alone(spark):
    rosters = {1: range(10), 2: range(10), 3: range(10), 4: range(5, 15), 5: range(100, 110), 6: [0, *range(200, 210)], 8: [0]}
    starts = {1: 0, 2: 5, 3: 5, 4: 9, 5: 9, 6: 9, 7: 3}
    got = {r.season: tuple(r)[1:] for r in season_leagues(league_of_rosters(spark, rosters, starts)).collect()}
    # 2 and 3 start together, so both follow 1; 4 overlaps all three alike and follows the later, smaller one.
    assert got == {1: (None, None, 1, 1), 2: (1, 1.0, 1, 2), 3: (1, 1.0, 1, 2), 4: (2, 5 / 15, 1, 3),
                   5: (None, None, 5, 1), 6: (None, None, 6, 1), 7: (None, None, 7, 1)}


def test_also_liked_matches_counting_all_pairs(spark):
    rng = np.random.default_rng(0)
    # t0 is liked by nearly everyone, and one voter likes nearly everything.
    votes = [(f"t{rng.zipf(1.3) % 60}", f"v{rng.integers(0, 80)}", int(rng.integers(-2, 4)), int(rng.integers(1, 4)))
             for _ in range(3000)]
    votes += [("t0", f"v{i}", 9, s) for i in range(70) for s in (1, 2, 3)] + [(f"t{i}", "v1", 9, 1) for i in range(58)]
    votes += [("t1", "v2", None, 1), ("alone", "hermit", 1, 1)]
    points = Counter()
    for track, voter, given, season in votes:
        points[season, voter, track] += given or 0
    liked = {}
    for (season, voter, track), total in points.items():
        if total > 0:
            liked.setdefault((season, voter), []).append(track)
    likes, together = Counter(t for tracks in liked.values() for t in tracks), Counter()
    for tracks in liked.values():
        together.update(permutations(tracks, 2))
    want = []
    for track in likes:
        partners = sorted((-n, b) for (a, b), n in together.items() if a == track)[:10]
        want += [(track, rank, b, -n, likes[track]) for rank, (n, b) in enumerate(partners, 1)]
    frame = spark.createDataFrame(votes, "track_uri string, voter_id string, points int, season int")
    assert sorted(map(tuple, also_liked_tracks(League.of(votes=frame)).collect())) == sorted(want)
