"""Each report with a DuckDB statement returns exactly that statement's rows."""

import os

import pytest

from tests.compare import assert_same, duck_rows, has_aware_timestamps, spark_rows
from tests.conftest import data_root, duck_for
from voteleague import League
from voteleague.plans.catalog import REPORTS

WITH_SQL = sorted(name for name, r in REPORTS.items() if r.sql)
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql(spark, ducks, name, folder):
    report = REPORTS[name]
    lg = League.read(spark, os.path.join(data_root(), folder))
    got = spark_rows(report.build(lg))
    raw = ducks[folder].execute(report.sql).fetchall()
    assert not has_aware_timestamps(raw), f"{name} returns zoned timestamps"
    want = duck_rows(ducks[folder], report.sql)
    assert_same(got, want, f"{name}@{folder}")
