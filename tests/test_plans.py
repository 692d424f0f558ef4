"""Shape of the physical plans: no Python evaluation, no Cartesian products, pruned scans."""

import os
import re

import pytest

from tests.conftest import data_root
from voteleague import League
from voteleague.plans.catalog import REPORTS

# Python evaluation, Cartesian products, and a single task holding all rows
# (what a window without partition keys or a global aggregate into one task needs).
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF", "Exchange SinglePartition")



def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lg(spark):
    return League.read(spark, os.path.join(data_root(), "sf0.001"))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan_stays_in_the_jvm(lg, name):
    plan = plan_text(REPORTS[name].build(lg))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["leaderboard_by_round", "round_scores", "voter_round_budgets",
                                  "genre_popularity", "vote_comment_words"])
def test_scans_read_only_needed_columns(lg, name):
    plan = plan_text(REPORTS[name].build(lg))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "description" not in schema and "playlist_url" not in schema
        assert "album" not in schema and "visible_to_voters" not in schema


def test_top_k_keeps_k_rows_per_task(lg):
    plan = plan_text(REPORTS["song_popularity"].build(lg))
    assert "WindowGroupLimit" in plan


def test_season_filter_reaches_the_scan(spark):
    lg = League.read(spark, os.path.join(data_root(), "sf0.001"), seasons=[1, 2])
    plan = plan_text(lg.votes)
    assert re.search(r"PushedFilters: \[[^\]]*In\(season", plan)


@pytest.mark.parametrize("name", ["genre_affinity", "voted_genres"])
def test_genres_travel_with_votes_as_lists(lg, name):
    """Counting genres per voter must not shuffle a row for every vote and genre."""
    plan = plan_text(REPORTS[name].build(lg))
    assert re.search(r"hashpartitioning\(season#\w+, voter_id#\w+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(season#\w+, voter_id#\w+, genre#", plan)


def test_taste_similarity_reads_the_votes_once(lg):
    """What it lists comes from the stored vectors; each use of them must not sum up the votes again."""
    files = REPORTS["taste_similarity"].build(lg).inputFiles()
    assert files and not any("votes.parquet" in f for f in files)


def test_lookback_joins_votes_without_grouping_them_first(lg):
    plan = plan_text(REPORTS["competitor_lookback"].build(lg))
    assert not re.search(r"hashpartitioning\(season#\w+, round_id#\w+, track_uri#\w+, voter_id#", plan)
