"""Archive texts stay as written, and jobs run in a session without any settings."""

import os
import subprocess
import sys
import zipfile

from tests.conftest import data_root
from voteleague.sources.quality import offending_rows


def test_repeated_rows_name_their_reason(spark):
    flagged = spark.createDataFrame([(1, [], 2), (2, ["x"], 1)], "v int, reasons array<string>, _copies long")
    assert [r.reasons for r in offending_rows(flagged, "votes").orderBy("copies").collect()] == [
        ["x"], ["repeated_row"]]


def test_reports_run_in_a_plain_session():
    code = ("import sys; from pyspark.sql import SparkSession; from voteleague import jobs; "
            "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); "
            "assert jobs.leaderboard(spark, sys.argv[1]).count()")
    folder = os.path.join(data_root(), "sf0.001")
    subprocess.run([sys.executable, "-c", code, folder], check=True, timeout=300)
