"""Laws the reports obey: input order, other seasons and the two vote scopes."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_root
from tests.league_rows import golden_league
from voteleague import League
from voteleague.plans import genres, outcomes, positions, rankings, voting

REPORTS = [rankings.leaderboard, rankings.song_popularity, outcomes.round_winners,
           positions.position_votes, genres.genre_popularity, voting.voter_submitter_matrix]


@pytest.fixture(scope="module")
def lg(spark):
    return League.read(spark, os.path.join(data_root(), "odd"))


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_reordering_input_changes_nothing(lg, report):
    shuffled = League.of(**{name: lg.table(name).repartition(7).sortWithinPartitions(F.rand(5))
                            for name in lg.names()})
    assert spark_rows(report(shuffled)) == spark_rows(report(lg))


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_other_seasons_do_not_change_a_season(spark, report):
    root = os.path.join(data_root(), "odd")
    alone = report(League.read(spark, root, seasons=[1]))
    together = report(League.read(spark, root)).where(F.col("season") == 1)
    assert spark_rows(alone) == spark_rows(together)


def test_matrix_sums_to_leaderboard_by_round(spark):
    lg = golden_league(spark)
    sums = (voting.voter_submitter_matrix(lg).groupBy("season", "submitter")
            .agg(F.sum("points").alias("points")))
    board = rankings.leaderboard_by_round(lg).select("season", F.col("name").alias("submitter"),
                                                     "points")
    assert spark_rows(sums) == spark_rows(board)


def test_scopes_agree_without_resubmissions(spark):
    lg = golden_league(spark)
    single = lg.replace(submissions=lg.submissions.where(
        ~((F.col("track_uri") == "t1") & (F.col("round_id") == "r2"))),
        votes=lg.votes.where(~((F.col("track_uri") == "t1") & (F.col("round_id") == "r2"))))
    assert spark_rows(rankings.leaderboard(single)) == spark_rows(
        rankings.leaderboard_by_round(single))
