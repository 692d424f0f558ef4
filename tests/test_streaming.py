"""Streaming jobs: results after the whole stream, and after a stop and restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from voteleague import League
from voteleague.plans import outcomes, rankings
from voteleague.operators.votes import BY_ROUND, BY_TRACK
from voteleague.sources.league import read_table
from voteleague.sources.schemas import ARTISTS, SUBMISSIONS, TAGS, TRACKS, VOTES
from voteleague.streaming.enrich import start_submission_enrichment
from voteleague.streaming.live import (
    live_leaderboard,
    live_round_scores,
    read_daily_vote_counts,
    start_daily_vote_counts,
    start_vote_totals,
)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _drop_files(votes, folder, parts):
    """Write the votes as ``parts`` files into the stream's source folder."""
    tmp = tempfile.mkdtemp(prefix="part-")
    votes.repartition(parts).write.mode("overwrite").parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(tmp):
        if name.endswith(".parquet"):
            os.replace(os.path.join(tmp, name), os.path.join(folder, f"{os.urandom(6).hex()}-{name}"))


@pytest.fixture(scope="module")
def votes(spark):
    return read_table(spark, os.path.join(data_root(), "odd"), "votes")


def test_live_totals_equal_batch_reports(spark, votes):
    root = os.path.join(data_root(), "odd")
    lg = League.read(spark, root)
    base = tempfile.mkdtemp(prefix="live-")
    source = os.path.join(base, "src", "votes.parquet")
    _drop_files(votes.where(F.col("season") < 110), source, 2)
    _run(start_vote_totals(spark, os.path.join(base, "src"), BY_ROUND, f"{base}/rt",
                           f"{base}/rck"))
    _run(start_vote_totals(spark, os.path.join(base, "src"), BY_TRACK, f"{base}/tt",
                           f"{base}/tck"))
    _drop_files(votes.where(F.col("season") >= 110), source, 2)
    _run(start_vote_totals(spark, os.path.join(base, "src"), BY_ROUND, f"{base}/rt",
                           f"{base}/rck"))
    _run(start_vote_totals(spark, os.path.join(base, "src"), BY_TRACK, f"{base}/tt",
                           f"{base}/tck"))
    scores = live_round_scores(spark, f"{base}/rt", lg)
    want = outcomes.round_scores(lg)
    assert scores.exceptAll(want).count() == 0 and want.exceptAll(scores).count() == 0
    board = live_leaderboard(spark, f"{base}/tt", lg)
    want = rankings.leaderboard(lg).drop("rank")
    assert board.exceptAll(want).count() == 0 and want.exceptAll(board).count() == 0


def test_daily_counts_judge_lateness_per_season(spark):
    def votes_at(season, *days):
        return [("t", "v", dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=d), 2, None, "r", season)
                for d in days]

    base = tempfile.mkdtemp(prefix="daily-")
    source = os.path.join(base, "src", "votes.parquet")
    # Season 2 ran a year before season 1 and arrives after it; only the vote of
    # season 1 that comes 30 days behind its own season is too late.
    for rows in (votes_at(1, 400, 430), votes_at(2, 0, 1) + votes_at(1, 400, 420), votes_at(2, 1, 2)):
        _drop_files(spark.createDataFrame(rows, VOTES), source, 1)
        _run(start_daily_vote_counts(spark, f"{base}/src", f"{base}/out", f"{base}/ck"))
    got = {(r.season, (r.day - dt.date(2024, 1, 1)).days): (r.votes, r.points)
           for r in read_daily_vote_counts(spark, f"{base}/out").collect()}
    assert got == {(1, 400): (1, 2), (1, 430): (1, 2), (1, 420): (1, 2),
                   (2, 0): (1, 2), (2, 1): (2, 4), (2, 2): (1, 2)}


def test_arriving_submissions_get_their_lookups(spark):
    base = tempfile.mkdtemp(prefix="enrich-")
    source = os.path.join(base, "src", "submissions.parquet")
    when = dt.datetime(2024, 1, 1)
    rows = [("t1", "x", None, "A", "c1", when, None, "r", True, 1),
            ("t2", "y", None, "B", "c1", when, None, "r", True, 1)]
    _drop_files(spark.createDataFrame(rows, SUBMISSIONS), source, 1)
    lookups = League.of(tracks=spark.createDataFrame([("t1", ["a1", "a2"], 61500)], TRACKS),
                        artists=spark.createDataFrame([("a1", "A", ["rock"])], ARTISTS),
                        tags=spark.createDataFrame([("A", "x", ["Indie", "Pop", "Live"])], TAGS))
    _run(start_submission_enrichment(spark, f"{base}/src", lookups, f"{base}/out", f"{base}/ck"))
    got = {r.track_uri: (r.artist_genres, r.track_tags, r.track_length_seconds)
           for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {"t1": (["rock"], ["indie", "pop"], 62), "t2": (None, None, None)}


def test_a_season_gets_one_file_from_a_batch_of_submissions(spark):
    base = tempfile.mkdtemp(prefix="enrich-files-")
    source = os.path.join(base, "src", "submissions.parquet")
    when = dt.datetime(2024, 1, 1)
    rows = [(f"t{i}", "x", None, "A", "c1", when, None, "r", True, season) for i in range(40) for season in (1, 2, 3)]
    _drop_files(spark.createDataFrame(rows, SUBMISSIONS), source, 4)
    lookups = League.of(tracks=spark.createDataFrame([], TRACKS), artists=spark.createDataFrame([], ARTISTS),
                        tags=spark.createDataFrame([], TAGS))
    _run(start_submission_enrichment(spark, f"{base}/src", lookups, f"{base}/out", f"{base}/ck"))
    written = spark.read.parquet(f"{base}/out")
    assert written.count() == len(rows)
    assert len(written.inputFiles()) == 3
