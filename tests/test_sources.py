"""Reading exports, storing seasons, snapshots, lookups and the directory."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_root
from voteleague import jobs
from voteleague.plans.roster import competitor_directory
from voteleague.sources import quality
from voteleague.sources.directory import merge_directory, write_directory
from voteleague.sources.league import League, read_table
from voteleague.sources.lookups import fetch_lookup, successful, upsert_by_key
from voteleague.sources.schemas import TRACKS

# Made-up export rows with the awkward cases: quoted commas, doubled quotes,
# embedded newlines, trailing spaces, non-ASCII, ids that look like numbers,
# an empty string next to a missing value, and columns in a shuffled order.
COMPETITORS = [["ID", "Name"], ["007", "Ada "], ["1e5", "Zoë"], ["c3", ""]]
ROUNDS = [["Name", "ID", "Created", "Description", "Playlist URL"],
          ["Songs, sung", "000a", "2024-01-02T03:04:05Z", 'He said "hi"\nthen left', None]]
SUBMISSIONS = [["Round ID", "Spotify URI", "Submitter ID", "Artist(s)", "Title", "Comment",
                "Extra"],
               ["000a", "spotify:track:1", "007", "A, B", "T", "line1\nline2", "x"],
               ["000a", "spotify:track:2", "", "C", "U", None, "y"]]
VOTES = [["Round ID", "Spotify URI", "Voter ID", "Points Assigned", "Comment", "Created"],
         ["000a", "spotify:track:1", "1e5", "3", "Don't", "2024-01-03T00:00:00Z"],
         ["000a", "spotify:track:1", "1e5", "oops", "", "2024-01-03T00:00:00Z"]]


def _csv_bytes(rows):
    """Every present value quoted, a missing one left empty, LF line ends."""
    def cell(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'
    return "".join(",".join(cell(v) for v in row) + "\n" for row in rows).encode("utf-8")


def _write_export(folder):
    os.makedirs(folder, exist_ok=True)
    for name, rows in (("competitors", COMPETITORS), ("rounds", ROUNDS),
                       ("submissions", SUBMISSIONS), ("votes", VOTES)):
        with open(os.path.join(folder, f"{name}.csv"), "wb") as f:
            f.write(_csv_bytes(rows))


def _check_tables(tables):
    comps = {r["competitor_id"]: r["name"] for r in tables["competitors"].collect()}
    assert comps["007"] == "Ada " and comps["1e5"] == "Zoë"
    # An empty quoted field stays an empty string; a missing one is NULL.
    assert comps["c3"] == ""
    (rnd,) = tables["rounds"].collect()
    assert rnd["round_id"] == "000a" and rnd["name"] == "Songs, sung"
    assert rnd["description"] == 'He said "hi"\nthen left' and rnd["playlist_url"] is None
    assert rnd["created"].year == 2024 and rnd["season"] == 4
    subs = sorted(tables["submissions"].collect(), key=lambda r: r["track_uri"])
    assert subs[0]["artists"] == "A, B" and subs[0]["comment"] == "line1\nline2"
    assert subs[1]["submitter_id"] == ""
    assert "Extra" not in tables["submissions"].columns
    votes = tables["votes"].collect()
    assert sorted(v["points"] if v["points"] is not None else -99 for v in votes) == [-99, 3]


def test_someone_missing_from_a_reloaded_roster_leaves_the_directory(spark):
    columns = "competitor_id string, name string, season int"
    first = spark.createDataFrame([("a", "Ann", 1), ("b", "Bo", 1), ("b", "Bo", 2), ("c", "Cy", 1)], columns)
    root = tempfile.mkdtemp(prefix="dir-")
    write_directory(spark, first, root, f"{root}/v0")
    merged = merge_directory(spark, spark.createDataFrame([("a", "Ann", 1)], columns), root,
                             f"{root}/v0", f"{root}/v1")
    assert sorted(map(tuple, merged.collect())) == [("a", "Ann", 1, 1, 1), ("b", "Bo", 2, 2, 1)]


def test_dedupe_and_quarantine_counts(spark):
    lg = League.read(spark, os.path.join(data_root(), "odd"))
    report = {r["table_name"]: r for r in quality.dedupe_report({"votes": lg.votes}).collect()}
    assert report["votes"]["rows_in"] == lg.votes.count()
    assert report["votes"]["rows_out"] == lg.votes.distinct().count()
    flagged = quality.flag_rows(lg)
    clean = quality.clean_rows(flagged["votes"])
    assert clean.count() + 0 <= lg.votes.distinct().count()
    assert clean.where(F.col("points").isNull()).count() == 0


def test_fetch_retries_and_records_failures(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",), ("c",), (None,)], "track_uri string")
    calls = {}

    def fetch(key):
        # Made-up service: "a" fails once, "b" always fails, "c" is unknown.
        calls[key] = calls.get(key, 0) + 1
        if key == "a" and calls[key] == 1:
            raise TimeoutError("slow")
        if key == "b":
            raise ConnectionError("down")
        if key == "c":
            return None
        return {"artist_ids": ["x"], "duration_ms": 1000}

    got = {r["track_uri"]: r for r in
           fetch_lookup(keys, "track_uri", fetch, TRACKS, attempts=3, delay=0.0).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"]["duration_ms"] == 1000 and got["a"]["error"] is None
    assert got["b"]["duration_ms"] is None and "down" in got["b"]["error"]
    assert got["c"]["error"] is None and got["c"]["artist_ids"] is None


def test_upsert_new_row_wins_and_is_idempotent(spark):
    stored = spark.createDataFrame([("t1", ["a"], 1), ("t2", ["b"], 2)], TRACKS)
    batch = spark.createDataFrame([("t2", ["c"], 20), ("t3", ["d"], 3)], TRACKS)
    once = upsert_by_key(stored, batch, "track_uri")
    twice = upsert_by_key(once, batch, "track_uri")
    want = [("t1", ["a"], 1), ("t2", ["c"], 20), ("t3", ["d"], 3)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_directory_merge_equals_full_build(spark):
    comps = read_table(spark, os.path.join(data_root(), "odd"), "competitors")
    root = tempfile.mkdtemp(prefix="dir-")
    write_directory(spark, comps.where(F.col("season") < 110), root, f"{root}/v0")
    merged = merge_directory(spark, comps.where(F.col("season") >= 110), root, f"{root}/v0",
                             f"{root}/v1")
    full = competitor_directory(comps)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


@pytest.mark.parametrize("table", ["competitors", "votes"])
def test_reading_a_season_subset(spark, table):
    root = os.path.join(data_root(), "sf0.001")
    some = read_table(spark, root, table, [1, 3])
    assert set(r["season"] for r in some.select("season").distinct().collect()) <= {1, 3}
    assert read_table(spark, root, table, []).count() == 0


def test_fetch_with_a_compound_key(spark):
    subs = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", None), ("B", "y")],
                                 "artists string, title string")
    got = fetch_lookup(subs, ["artists", "title"], lambda k: {"tags": [k[0] + k[1]]},
                       T.StructType([T.StructField("artists", T.StringType()),
                                     T.StructField("title", T.StringType()),
                                     T.StructField("tags", T.ArrayType(T.StringType()))]),
                       attempts=1, delay=0.0)
    assert sorted((r["artists"], r["title"], r["tags"]) for r in got.collect()) == [
        ("A", "x", ["Ax"]), ("B", "y", ["By"])]
    assert successful(got).columns == ["artists", "title", "tags"]


def test_clean_rows_of_many_seasons_take_few_files(spark, tmp_path, monkeypatch):
    ids = ["round_id", "competitor_id", "submitter_id", "voter_id", "track_uri"]
    rows = spark.range(1, 301).select(F.col("id").cast("int").alias("season"), F.lit(1).alias("points"),
                                      *[F.lit("x").alias(c) for c in ids])
    for name in ("competitors", "rounds", "submissions", "votes"):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(jobs, "work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    assert jobs.quarantine_bad_rows(spark, str(tmp_path)).isEmpty()
    clean = tmp_path / "quarantine" / "clean" / "votes.parquet"
    assert spark.read.parquet(str(clean)).count() == 300
    assert len(list(clean.rglob("part-*"))) < 100
