"""Runs that follow one another, and rows that earlier cuts would have lost."""

import datetime as dt

import pytest
from aulaflow import config
from aulaflow.functions.text import labelled_value
from aulaflow.plans.change_feed import apply_changes_run
from aulaflow.plans.roster import reconcile_roster_job
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.streaming.day_upsert import upsert_access_day
from pyspark.sql import functions as F


def test_second_roster_run_enrols_nobody_again(spark, root):
    folder = fresh_dir(spark, "test_roster_twice")
    first = reconcile_roster_job(spark, root, folder)
    enrolled = first.where(F.col("resultado") == config.ROSTER_ENROLLED).count()
    roles = StateStore(spark, folder).read("role_assignment").count()
    second = reconcile_roster_job(spark, root, folder)
    assert enrolled > 0
    assert second.where(F.col("resultado") == config.ROSTER_ENROLLED).count() == 0
    assert StateStore(spark, folder).read("role_assignment").count() == roles


def test_enrolments_of_earlier_roster_runs_stay(spark, root):
    folder = fresh_dir(spark, "test_roster_enrolments")
    halves = [Catalog(spark, root).registrar_roster.where(f"crc32(numerodocumento) % 2 = {i}")
              .write.parquet(f"{folder}/half{i}") for i in (0, 1)]
    assert len(halves) == 2
    stored, enrolled = [], 0
    for i in (0, 1):
        out = reconcile_roster_job(spark, root, folder, paths={"registrar_roster": f"{folder}/half{i}"})
        enrolled += out.where(F.col("resultado") == config.ROSTER_ENROLLED).count()
        stored.append(StateStore(spark, folder).read("enrolment").count())
    assert 0 < stored[0] < stored[1] == enrolled


def test_late_row_with_a_small_id_is_counted(spark, root):
    log = Catalog(spark, root).event_log
    view = log.where("target = 'course' AND action = 'viewed' AND courseid > 1").limit(1)
    row = view.withColumns({"id": F.lit(100).cast("bigint"), "userid": F.lit(1001).cast("bigint"),
                            "timecreated": F.lit(1739800000).cast("bigint")})
    late = row.withColumns({"id": F.lit(2).cast("bigint"), "userid": F.lit(1002).cast("bigint")})
    zero = row.withColumns({"id": F.lit(3).cast("bigint"), "timecreated": F.lit(0).cast("bigint")})
    store = StateStore(spark, fresh_dir(spark, "test_late"))
    assert upsert_access_day(row, store, dt.date(2025, 3, 1)).count() == 1
    table = upsert_access_day(row.union(late).union(zero), store, dt.date(2025, 3, 2))
    assert {r.userid for r in table.collect()} == {1001, 1002} and table.count() == 3


def test_whole_feed_has_no_term_window(spark, root, monkeypatch):
    from aulaflow.plans import change_feed
    feed = Catalog(spark, root).registrar_change
    moved = feed.withColumn("fechacreacion", F.col("fechacreacion") - F.expr("INTERVAL 5 YEARS"))
    monkeypatch.setattr(change_feed, "Catalog", lambda s, r: Catalog(s, r).with_table(
        "registrar_change", moved))
    assert apply_changes_run(spark, root).count() > 0


def test_long_blank_run_after_a_label(spark):
    html = spark.createDataFrame([("Fecha:" + " " * 20_000 + "<b>hoy</b>",)], "h string")
    assert html.select(labelled_value("h", "Fecha:")).first()[0] == "hoy"


def test_unreadable_commit_log_is_an_error(spark, tmp_path):
    commits = tmp_path / "_commits" / "version=1"
    commits.mkdir(parents=True)
    (commits / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        StateStore(spark, str(tmp_path)).version()
