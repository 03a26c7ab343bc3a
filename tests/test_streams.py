"""Streamed jobs equal their batch result however the input is split into
micro-batches and whether or not the stream is restarted."""

from __future__ import annotations

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from aulaflow.plans.change_feed import OUTCOME_COLUMNS, change_enrolments_run, classify_changes
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.streaming.changes import stream_changes
from aulaflow.streaming.first_access import stream_first_access
from aulaflow.streaming.weekly_access import stream_weekly_access, weekly_access_batch


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _state(spark, folder, table):
    return StateStore(spark, os.path.join(folder, "state")).read(table)


def test_weekly_access_stream_equals_batch_across_splits_and_restart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = Catalog(spark, root).event_log
    want = weekly_access_batch(log)
    src = fresh_dir(spark, "test_stream_src")
    state = fresh_dir(spark, "test_stream_state")
    ranked = log.withColumn("_chunk", F.ntile(6).over(
        Window.orderBy("id")))
    for i in (1, 2):
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1) \
            .write.mode("append").parquet(src)
        time.sleep(0.05)
    stream_weekly_access(spark, src, state, files_per_batch=1)
    for i in (3, 4, 5, 6):  # more data arrives; the stream restarts from its checkpoint
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1) \
            .write.mode("append").parquet(src)
        time.sleep(0.05)
    got = stream_weekly_access(spark, src, state, files_per_batch=2)
    assert _same(got, want)


def test_first_access_does_not_depend_on_batches_or_restarts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lms = Catalog(spark, root)
    # The log of the enrolled users only, with some views moved near the bounds of a week.
    log = lms.event_log.filter("action = 'viewed' OR id % 7 = 0")
    once = fresh_dir(spark, "test_first_once")
    log.repartition(1).write.parquet(f"{once}/log")
    want = stream_first_access(spark, root, os.path.join(root, "registrar_change*.parquet"),
                               f"{once}/log", once)
    assert want.filter("primer_ingreso IS NOT NULL").count() > 0
    src, parts = fresh_dir(spark, "test_first"), {}
    for name, df, key in (("log", log, "id"), ("changes", lms.registrar_change, "seq")):
        parts[name] = df.withColumn("_chunk", F.ntile(4).over(Window.orderBy(key)))

    def arrive(name: str, chunk: int) -> None:
        parts[name].filter(F.col("_chunk") == chunk).drop("_chunk").coalesce(1).write.mode(
            "append").parquet(f"{src}/{name}")
        time.sleep(0.05)

    # The log runs ahead of the feed, then the feed ahead of the log.
    for steps in ((("log", 1), ("log", 2), ("changes", 1)), (("changes", 2), ("changes", 3), ("changes", 4)),
                  (("log", 3), ("log", 4))):
        for step in steps:
            arrive(*step)
        got = stream_first_access(spark, root, f"{src}/changes", f"{src}/log", src, files_per_batch=1)
    assert _same(got, want)


def test_first_access_ignores_copies_and_rows_that_are_no_views(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = fresh_dir(spark, "test_first_odd")
    log = Catalog(spark, root).event_log.withColumn("id", 2 * F.col("id"))
    # Made up for the test: copies, and a row before each view without action, target or user.
    odd = log.filter("id % 3 = 0")
    for i, name in enumerate(("action", "target", "userid", "courseid")):
        kind = log.schema[name].dataType
        odd = odd.unionByName(log.filter(f"id % 5 = {i}").withColumns({
            "id": F.col("id") - 1, "timecreated": F.col("timecreated") - 1, name: F.lit(None).cast(kind)}))
    log.unionByName(odd).write.parquet(f"{folder}/log")
    changes = os.path.join(root, "registrar_change*.parquet")
    want = stream_first_access(spark, root, changes, os.path.join(root, "event_log*.parquet"), f"{folder}/a")
    got = stream_first_access(spark, root, changes, f"{folder}/log", f"{folder}/b")
    assert want.filter("primer_ingreso IS NOT NULL").count() > 0
    assert _same(got, want)


def test_change_stream_equals_one_batch_run(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lms = Catalog(spark, root)
    want = classify_changes(lms, lms.registrar_change, None, dry_run=False).select(
        *OUTCOME_COLUMNS)
    src = fresh_dir(spark, "test_changes_src")
    ranked = lms.registrar_change.withColumn("_chunk", F.ntile(4).over(
        Window.orderBy("seq")))
    state = fresh_dir(spark, "test_changes_state")
    before = {}
    for i in (1, 2, 3, 4):
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1) \
            .write.mode("append").parquet(src)
        time.sleep(0.05)
        got = stream_changes(spark, root, src, state, files_per_batch=1)
        roles = _state(spark, state, "role_assignment")
        held = roles.groupBy("userid", "contextlevel", "instanceid", "roleid").agg(
            F.min("id").alias("id"), F.min("timemodified").alias("time")).collect()
        now = {r[:4]: r[4:] for r in map(tuple, held)}
        # What a batch does not change keeps its id and time.
        assert all(now[k] == v for k, v in before.items() if k in now)
        before = now
    assert _same(got, want)
    enrolled = _state(spark, state, "enrolment")
    assert _same(enrolled.select("userid", "courseid"),
                 change_enrolments_run(spark, root).select("userid", "courseid"))
    # Replaying rows already processed: they read as already processed and change no state.
    ranked.filter(F.col("_chunk") == 1).drop("_chunk").coalesce(1) \
        .write.mode("append").parquet(src)
    got = stream_changes(spark, root, src, state, files_per_batch=1)
    replayed = got.groupBy("seq").count().filter("count > 1")
    assert replayed.count() > 0
    assert _same(_state(spark, state, "role_assignment"), roles)
    assert _same(_state(spark, state, "enrolment"), enrolled)
