"""Registrar jobs: dry runs write nothing, replays change nothing, and the
state store publishes versions whole."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.plans.change_feed import (TERM_CURSOR, TERM_NOW, apply_changes, apply_final_roles,
                                        change_enrolments, classify_changes, notification_outbox,
                                        process_changes, roles_in_question)
from aulaflow.plans.roster import reconcile_roster_job, write_enrolments
from aulaflow.plans.withdrawals import process_withdrawals_job
from aulaflow.runtime import fresh_dir, materialize
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.streaming.day_upsert import upsert_access_day
from aulaflow.operators.views import view_events


def test_state_store_versions(spark):
    store = StateStore(spark, fresh_dir(spark, "test_store"))
    assert store.version() is None and store.read("t") is None
    a = spark.createDataFrame([(1,)], "x int")
    store.commit(1, {"t": a})
    store.commit(2, {"u": spark.createDataFrame([(2,)], "y int")})
    assert store.version() == 2
    assert store.read("t").first()["x"] == 1  # carried over unchanged
    store.commit(2, {"t": spark.createDataFrame([(9,)], "x int")})  # replay: ignored
    assert store.read("t").first()["x"] == 1


def test_dry_run_writes_nothing(spark, root):
    d = fresh_dir(spark, "test_dry")
    out = reconcile_roster_job(spark, root, d, dry_run=True)
    assert out.count() > 0
    assert not os.path.exists(d)
    store = StateStore(spark, fresh_dir(spark, "test_dry_changes"))
    lms = Catalog(spark, root)
    res = process_changes(lms, store, TERM_NOW, TERM_CURSOR, dry_run=True)
    assert res.filter(F.col("estado") == config.STATUS_SIMULATED).count() > 0
    assert store.version() is None


def test_change_feed_replay_changes_nothing(spark, root):
    lms = Catalog(spark, root)
    store = StateStore(spark, fresh_dir(spark, "test_replay"))
    first = process_changes(lms, store, TERM_NOW, TERM_CURSOR)
    assert first.filter(F.col("estado") == config.STATUS_OK).count() > 0
    roles_1 = store.read("role_assignment")
    n_roles = roles_1.count()
    again = process_changes(lms, store, TERM_NOW, TERM_CURSOR)
    success = again.filter(F.col("estado").isin(config.STATUS_OK, config.STATUS_REPORTED))
    assert success.count() == 0
    assert store.read("role_assignment").count() == n_roles
    assert store.read("cursor").first()["cursor"] == TERM_NOW


def test_enrolment_law_second_run_adds_nothing(spark, root):
    d = fresh_dir(spark, "test_enrol")
    reconcile_roster_job(spark, root, d)
    roles = StateStore(spark, d).read("role_assignment")
    lms = Catalog(spark, root).with_table("role_assignment", roles)
    from aulaflow.plans.roster import reconcile_roster
    again = reconcile_roster(lms)
    assert write_enrolments(lms, again).count() == 0


def test_withdrawals_replay(spark, root):
    d = fresh_dir(spark, "test_withdraw")
    first = process_withdrawals_job(spark, root, d, dt.date(2025, 1, 27), dt.date(2025, 2, 9))
    n = first.count()
    assert n > 0
    roles = StateStore(spark, d).read("role_assignment")
    hit = first.select(F.col("id_asignacion_rol").alias("id"))
    assert roles.join(hit, "id").filter(F.col("roleid") != 9).count() == 0
    assert roles.count() == Catalog(spark, root).role_assignment.count()
    again = process_withdrawals_job(spark, root, d, dt.date(2025, 1, 27), dt.date(2025, 2, 9))
    assert again.count() == 0  # every pair was handled: nothing new
    after = StateStore(spark, d).read("role_assignment")
    assert after.exceptAll(roles).count() == 0 and roles.exceptAll(after).count() == 0


def test_day_upsert_equals_one_pass(spark, root):
    lms = Catalog(spark, root)
    log = lms.event_log
    store = StateStore(spark, fresh_dir(spark, "test_upsert"))
    for d in (dt.date(2025, 2, 15), dt.date(2025, 3, 1), dt.date(2025, 3, 1),
              dt.date(2025, 6, 30)):
        table = upsert_access_day(log, store, d)
    once = (view_events(log, None).groupBy("userid", "courseid", "day")
            .agg(F.count_distinct("id").alias("views")))
    assert table.exceptAll(once).count() == 0 and once.exceptAll(table).count() == 0


def test_programme_and_type_filters(spark, root):
    from aulaflow.plans.roster import reconcile_roster
    from aulaflow.sources.registrar import read_since
    lms = Catalog(spark, root)
    code = lms.registrar_roster.select("codigoprograma").first()[0]
    r = reconcile_roster(lms, programme=code, semester="1", dry_run=True)
    assert r.count() <= reconcile_roster(lms, dry_run=True).count()
    only = read_since(lms, TERM_NOW, TERM_CURSOR, types=(config.CHANGE_CANCEL,))
    assert only.filter(F.col("valortipo") != config.CHANGE_CANCEL).count() == 0
    assert only.count() > 0


def test_legacy_change_run_commits_the_legacy_fold(spark, root):
    lms = Catalog(spark, root)
    store = StateStore(spark, fresh_dir(spark, "test_legacy_changes"))
    out = process_changes(lms, store, TERM_NOW, TERM_CURSOR, legacy=True)
    assert out.count() > 0
    roles = store.read("role_assignment")
    assert roles.count() >= lms.role_assignment.count() - out.count()
    assert roles.select("id").distinct().count() == roles.count()


def test_one_pass_over_the_roles_answers_all_that_a_run_asks(spark, root):
    lms = Catalog(spark, root)
    ra = lms.role_assignment
    # Made up for the test: roles without user, course, context, level or role, and copies.
    odd = [ra.filter("id % 7 = 0")] + [
        ra.filter(f"id % 11 = {i}").withColumn(name, F.lit(None).cast("bigint"))
        for i, name in enumerate(("userid", "instanceid", "contextid", "contextlevel", "roleid"))]
    for rows in odd:
        ra = ra.unionByName(rows)
    lms = lms.with_table("role_assignment", materialize(ra, fresh_dir(spark, "test_roles")))
    outcomes = materialize(classify_changes(lms, lms.registrar_change, None, dry_run=False),
                           fresh_dir(spark, "test_outcomes"))
    known = materialize(roles_in_question(lms.role_assignment, outcomes), fresh_dir(spark, "test_known"))
    assert known.count() < lms.role_assignment.count()
    brief = lms.with_table("role_assignment", known)
    final = materialize(apply_changes(outcomes, lms), fresh_dir(spark, "test_final"))
    roles = apply_final_roles(lms, final, 0, known)
    pairs = [(apply_changes(outcomes, brief), final),
             (change_enrolments(outcomes, brief), change_enrolments(outcomes, lms)),
             (notification_outbox(brief, outcomes), notification_outbox(lms, outcomes)),
             (roles, apply_final_roles(lms, final, 0))]
    for found, expected in pairs:
        assert expected.count() > 0
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    plan = roles._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("modifierid") and len(re.findall(r"Relation \[[^]]*modifierid", plan)) == 1


def test_store_opens_its_own_tables_without_a_job(spark):
    store = StateStore(spark, fresh_dir(spark, "test_store_jobs"))
    store.stage("a", spark.range(2))
    store.commit(1, {"b": spark.range(3)})
    spark.sparkContext.setJobGroup("open", "tables of the store")
    a, b = store.read("a"), store.read("b")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("open")
    assert (a.count(), b.count()) == (2, 3)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("open")
    again = StateStore(spark, store.path)
    assert (again.read("a").count(), again.read("b").count()) == (2, 3)
