"""The replayed change job against a plain loop over its rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from aulaflow import config
from aulaflow.plans import backfill
from aulaflow.plans.backfill import change_job_backfill
from aulaflow.plans.change_feed import classify_changes
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def _expected(lms: Catalog) -> list[tuple]:
    """Each day's rows one by one, with a set as the ledger."""
    groups = Counter((r.summary or "").strip() for r in lms.lms_course.collect())
    users = {r.username for r in lms.lms_user.collect()}
    rows = [r for r in lms.registrar_change.collect()
            if r.periodoacademico.startswith("2025-1") and "pregrado" in r.periodoacademico.lower()
            and r.idperiodoacademico not in (None, config.EXCLUDED_PERIOD_ID)]
    rows.sort(key=lambda r: (r.fechacreacion, r.seq))
    day = rows[0].fechacreacion.date() + DAY
    seen, out = set(), []
    while day <= rows[-1].fechacreacion.date() + DAY:
        now, totals = dt.datetime.combine(day, dt.time()), Counter()
        for r in rows:
            if now - DAY <= r.fechacreacion <= now:
                group, user = r.idgrupo.strip(), r.numerodocumento.strip()
                key = (group, user, r.valortipo, r.fechacreacion)
                if r.valortipo not in config.CHANGE_TYPES:
                    state = config.STATUS_UNKNOWN_TYPE
                elif key in seen:
                    state = config.STATUS_DONE_BEFORE
                elif r.valortipo == config.CHANGE_GROUP:
                    state = config.STATUS_REPORTED
                elif groups[group] != 1:
                    state = config.STATUS_NO_COURSE
                else:
                    state = config.STATUS_OK if user in users else config.STATUS_NO_USER
                if state in (config.STATUS_OK, config.STATUS_REPORTED):
                    seen.add(key)
                totals[r.valortipo, state] += 1
        out += [(day, *k, n) for k, n in totals.items()] or [(day, "-", config.STATUS_NO_ROWS, 0)]
        day += DAY
    return sorted(out)


def test_interrupted_replay_goes_on_where_it_stopped(spark, root):
    lms = Catalog(spark, root)
    at = F.col("fechacreacion")
    early = lms.registrar_change.filter(at < F.lit("2025-02-06").cast("timestamp_ntz"))
    # Some rows fall on midnight, where two runs meet.
    lms = lms.with_table("registrar_change", early.withColumn("fechacreacion", F.when(
        F.col("seq") % 5 == 0, F.date_trunc("DAY", at).cast("timestamp_ntz")).otherwise(at)))
    folder = fresh_dir(spark, "test_backfill")
    first = change_job_backfill(lms, StateStore(spark, folder), runs=3)
    assert first.select("run_date").distinct().count() == 3
    found = change_job_backfill(lms, StateStore(spark, folder))
    expected = _expected(lms)
    assert sorted(map(tuple, found.collect())) == expected
    days = len({r[0] for r in expected})
    assert StateStore(spark, folder).version() == days
    again = change_job_backfill(lms, StateStore(spark, folder))
    assert again.count() == len(expected) and StateStore(spark, folder).version() == days


def test_feed_without_eligible_changes(spark, root):
    lms = Catalog(spark, root)
    found = change_job_backfill(lms, StateStore(spark, fresh_dir(spark, "test_backfill")), prefix="1999")
    assert found.collect() == []


def test_runs_send_no_table_through_the_driver(spark, root, monkeypatch):
    plans, name = [], "spark.sql.autoBroadcastJoinThreshold"

    def run(lms, state, now, cursor):
        outcomes = classify_changes(lms, lms.registrar_change, None, dry_run=False)
        plans.append(outcomes._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(backfill, "process_changes", run)
    before = spark.conf.get(name)
    change_job_backfill(Catalog(spark, root), StateStore(spark, fresh_dir(spark, "test_backfill")), runs=1)
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
    assert spark.conf.get(name) == before
