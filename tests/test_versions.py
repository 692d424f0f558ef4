"""Versions that switch all four tables together, and sums per season that merge."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tests.conftest import data_root
from voteleague import League
from voteleague.plans.alltime import all_time_rankings, refresh_season_sums
from voteleague.sources.schemas import EXPORT_TABLES
from voteleague.sources.versions import VersionedLeague


def counts(lg):
    return {name: lg.table(name).count() for name in EXPORT_TABLES}


def test_readers_see_one_version_in_all_tables(spark, tmp_path):
    stored = League.read(spark, os.path.join(data_root(), "sf0.001"))
    tables = {name: stored.table(name) for name in EXPORT_TABLES}
    league = VersionedLeague(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no version 0"):
        league.read()
    assert league.load({name: df.limit(5) if name == "votes" else df for name, df in tables.items()}) == 1
    early = league.read()
    before = counts(early)
    season = {name: df.where("season = 1") for name, df in tables.items()}
    broken = season | {"votes": season["votes"].withColumn("points", F.raise_error(F.lit("made to fail")).cast("int"))}
    with pytest.raises(Exception, match="made to fail"):
        league.load(broken)
    assert league.latest() == 1 and counts(league.read()) == before
    assert league.load(season | {"rounds": season["rounds"].limit(0)}) == 2
    assert counts(early) == before  # read before the load, and still the same
    now = league.read()
    assert now.votes.where("season = 1").count() == season["votes"].count()
    assert now.rounds.where("season = 1").isEmpty() and now.rounds.count() > 0
    assert league.restore(1) == 3
    assert_same(spark_rows(league.read().votes), spark_rows(early.votes))


def test_files_of_a_load_do_not_grow_with_its_seasons(spark, tmp_path):
    columns = {"season": F.col("id").cast("int"), "points": F.lit(1), "created": F.lit(0).cast("timestamp")}
    tables = {name: spark.range(300).select(*[
        columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        for name, schema in EXPORT_TABLES.items()}
    league = VersionedLeague(spark, str(tmp_path))
    league.load(tables)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list((tmp_path / "loads").rglob("*.parquet/**/part-*.parquet"))) <= 4 * tasks
    assert league.history().where("rows = 1").count() == 4 * 300


def test_refreshed_rankings_equal_fresh_ones(spark, tmp_path):
    lg = League.read(spark, os.path.join(data_root(), "sf0.001"))
    stored, fresh = str(tmp_path / "stored"), str(tmp_path / "fresh")
    refresh_season_sums(lg.replace(votes=lg.votes.where("points > 1")), stored)
    # One season loses all its votes, and the others get theirs back.
    final = lg.replace(votes=lg.votes.where("season <> 2"))
    for _ in range(2):
        refresh_season_sums(final, stored, F.col("season") > 0)
        refresh_season_sums(final, fresh)
        assert_same(spark_rows(all_time_rankings(spark, stored)), spark_rows(all_time_rankings(spark, fresh)))


def test_sums_of_many_seasons_take_few_files(spark, tmp_path):
    seasons = spark.range(1, 301).select(F.col("id").cast("int").alias("season"), F.lit("t").alias("track_uri"))
    lg = League.of(competitors=seasons.withColumn("competitor_id", F.lit("c")),
                   submissions=seasons.withColumns({"submitter_id": F.lit("c"), "artists": F.lit("a"), "title": F.lit("b")}),
                   votes=seasons.withColumn("points", F.lit(2)))
    path = str(tmp_path / "sums")
    refresh_season_sums(lg, path)
    # Season 7 comes back without votes.
    refresh_season_sums(lg.replace(votes=lg.votes.where("season <> 7")), path, [7])
    ranked = {(r.kind, r.item, r.points, r.seasons) for r in all_time_rankings(spark, path).collect()}
    assert ranked == {("competitor", "c", 598, 299), ("song", "a - b", 598, 299)}
    assert len(list((tmp_path / "sums").rglob("part-*"))) < 100
