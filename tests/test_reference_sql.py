"""Each job against its DuckDB reference SQL, on the odd snapshot (nulls,
repeated rows and keys) and on the smallest one."""

from __future__ import annotations

import os

import pytest

from aulaflow.jobs import JOBS, reference_sql
from compare import diff, duck_rows, spark_rows
from conftest import DATA_DIR, duck

WITH_SQL = [n for n in JOBS if reference_sql(n) is not None]
SNAPSHOTS = ("odd", "sf0.001")


@pytest.fixture(scope="module", params=SNAPSHOTS)
def snapshot(request):
    root = os.path.join(DATA_DIR, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, snapshot, name):
    root, con = snapshot
    df = JOBS[name](spark, root)
    got = spark_rows(df, df.columns)
    want = duck_rows(con, reference_sql(name), df.columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
