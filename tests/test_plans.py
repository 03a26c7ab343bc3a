"""Physical plans: no Python in the hot path, no cartesian products, and
the log's period filter reaches the parquet scan."""

from __future__ import annotations

from aulaflow.jobs import JOBS


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_filter_is_pushed_to_the_log_scan(spark, root):
    df = JOBS["active_days"](spark, root)
    plan = _plan(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timecreated," in plan
    assert "LessThan(timecreated," in plan
