"""A hand-sized league with known answers, built to expose the matching rules.

Every row is made up for the tests. One season; ``t1`` is submitted twice
(in two rounds); ``t0`` sorts first and gets no votes.
"""

import datetime as dt

from voteleague import League
from voteleague.sources.schemas import ENRICHED_SUBMISSIONS, TRACKS, ARTISTS, TAGS
from voteleague.sources.schemas import COMPETITORS, ROUNDS, VOTES

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

COMPETITOR_ROWS = [("c1", "Ada", 1), ("c2", "Bo", 1), ("c3", "Cy", 1), ("c4", "Di", 1)]
ROUND_ROWS = [("r1", T0, "One", None, None, 1),
              ("r2", T0 + dt.timedelta(days=7), "Two", None, None, 1)]
SUBMISSION_ROWS = [
    # round, track, submitter, artists, title, artist_genres, track_tags
    ("r1", "t1", "c1", "A", "x", ["rock"], ["rock", "indie"]),
    ("r1", "t2", "c2", "B", "y", ["pop"], None),
    ("r1", "t3", "c3", "A", "z", [], ["jazz"]),
    ("r2", "t0", "c4", "C", "w", ["folk"], []),
    ("r2", "t1", "c2", "A", "x", ["rock"], ["rock", "indie"]),
    ("r2", "t4", "c3", "D", "v", ["pop"], ["dance"]),
]
VOTE_ROWS = [
    ("r1", "t1", "c2", 3, "Great song!"),
    ("r1", "t1", "c3", 2, None),
    ("r1", "t2", "c1", -1, "ok"),
    ("r1", "t2", "c3", 2, None),
    ("r1", "t3", "c1", 0, "Don't love it"),
    ("r2", "t1", "c3", -1, None),
    ("r2", "t4", "c1", 3, "great café"),
    ("r2", "t4", "c2", 2, None),
]


def golden_league(spark) -> League:
    comps = spark.createDataFrame(COMPETITOR_ROWS, COMPETITORS)
    rounds = spark.createDataFrame(ROUND_ROWS, ROUNDS)
    subs = spark.createDataFrame(
        [(t, title, None, artists, who, T0, None, r, True, 1, g, tags, None)
         for r, t, who, artists, title, g, tags in SUBMISSION_ROWS], ENRICHED_SUBMISSIONS)
    votes = spark.createDataFrame(
        [(t, who, T0, p, c, r, 1) for r, t, who, p, c in VOTE_ROWS], VOTES)
    return League.of(competitors=comps, rounds=rounds, submissions=subs, votes=votes,
                     tracks=spark.createDataFrame([], TRACKS),
                     artists=spark.createDataFrame([], ARTISTS),
                     tags=spark.createDataFrame([], TAGS))
