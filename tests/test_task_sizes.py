"""A task's share of a table stays bounded as the table grows."""

from __future__ import annotations

from aulaflow import runtime
from aulaflow.operators.study_time import study_time
from aulaflow.streaming.weekly_access import id_range_size, running_max


def test_study_time_deals_a_longer_log_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    log = spark.range(1000).selectExpr("id", "id % 50 AS userid", "id % 3 AS courseid",
                                       "1740000000 + id * 60 AS timecreated")
    plan = study_time(log)._jdf.queryExecution().executedPlan().toString()
    assert ", 100), REPARTITION_BY_NUM" in plan


def test_ranges_of_the_running_maximum_do_not_grow_with_the_log(spark):
    for rows in (10**7, 10**9, 10**11):
        assert id_range_size(spark, 1, rows, rows) <= runtime.ROWS_PER_TASK


def test_running_maximum_sorts_a_quarter_of_the_usual_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    log = spark.range(1000).selectExpr("id", "1740000000 + id * 60 AS timecreated")
    plan = running_max(log, None)._jdf.queryExecution().executedPlan().toString()
    assert ", 400), REPARTITION_BY_NUM" in plan
