"""The registrar's change feed: additions, cancellations and group changes.

Each run reads the feed since the saved cursor, classifies every row with
one set of joins (users, courses, the idempotency ledger) and an ordered
``when`` chain, folds accepted changes into each (user, course)'s final
role, and, unless a dry run, commits roles, ledger, outbox and cursor as
one version of a ``StateStore``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import full_name, strip
from aulaflow.functions.time import local_wallclock_epoch
from aulaflow.operators.lookups import course_members, unique_course_by_summary, user_by_username
from aulaflow.plans.roster import course_contexts, with_fresh_ids
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.registrar import read_since
from aulaflow.sources.schemas import LEDGER_SCHEMA

KEY = ["idgrupo", "username", "tipo", "event_time"]
SUCCESS = (config.STATUS_REPORTED, config.STATUS_OK, config.STATUS_SIMULATED)

# Whole-feed window of the jobs' default runs: the term, both ends included.
TERM_CURSOR = config.TERM_CURSOR
TERM_NOW = config.TERM_NOW


def feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with trimmed keys and the ledger key columns."""
    return feed.select("seq", strip("idgrupo").alias("idgrupo"),
                       strip("numerodocumento").alias("username"),
                       F.col("valortipo").alias("tipo"),
                       F.col("fechacreacion").alias("event_time"), "nombres", "apellidos")


def skip_processed(feed: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Flag rows whose key is in the ledger or on an earlier row of the
    batch (by event time, then arrival order); keys compare exactly."""
    rows = feed_rows(feed)
    first = F.row_number().over(Window.partitionBy(*KEY).orderBy("event_time", "seq")) > 1
    out = rows.withColumn("repeat", first)
    if ledger is not None:
        seen = ledger.select(*KEY).distinct().withColumn("in_ledger", F.lit(True))
        out = out.join(seen, KEY, "left")
    else:
        out = out.withColumn("in_ledger", F.lit(None).cast("boolean"))
    return out.withColumn("processed", F.col("repeat") | F.coalesce("in_ledger", F.lit(False)))


def classify_changes(lms: Catalog, feed: DataFrame, ledger: DataFrame | None,
                     dry_run: bool) -> DataFrame:
    """One outcome per feed row, first match wins: unknown type; already
    processed (ledger, or an earlier successful row of the run); group
    change reported; no single course for the group; unknown user; else
    processed.  In a dry run successes read as simulated."""
    rows = skip_processed(feed, ledger)
    courses = unique_course_by_summary(lms)
    users = user_by_username(lms, live_only=False)
    x = rows.join(courses, "idgrupo", "left").join(users, "username", "left")
    known = F.col("tipo").isin(list(config.CHANGE_TYPES))
    ok = config.STATUS_SIMULATED if dry_run else config.STATUS_OK
    reported = config.STATUS_SIMULATED if dry_run else config.STATUS_REPORTED
    lookup = (F.when(F.col("tipo") == config.CHANGE_GROUP, F.lit(reported))
              .when(F.col("courseid").isNull(), F.lit(config.STATUS_NO_COURSE))
              .when(F.col("userid").isNull(), F.lit(config.STATUS_NO_USER))
              .otherwise(F.lit(ok)))
    # A repeat of a key is "already processed" only if the key succeeds;
    # every row of a key shares its lookups, so the first row's outcome is
    # this row's lookup outcome.
    estado = (F.when(~known, F.lit(config.STATUS_UNKNOWN_TYPE))
              .when(F.coalesce("in_ledger", F.lit(False)), F.lit(config.STATUS_DONE_BEFORE))
              .when(F.col("repeat") & lookup.isin(*SUCCESS), F.lit(config.STATUS_DONE_BEFORE))
              .otherwise(lookup))
    return x.select("seq", "tipo", "username", full_name("nombres", "apellidos").alias("nombre"),
                    "email", "idgrupo", F.col("fullname").alias("curso"),
                    F.col("event_time").alias("fecha_oracle"), estado.alias("estado"),
                    "userid", "courseid")


def apply_changes(outcomes: DataFrame, lms: Catalog) -> DataFrame:
    """Final role per (user, course) after the accepted additions and
    cancellations, the last by (event time, seq) winning."""
    acc = outcomes.filter((F.col("estado") == config.STATUS_OK)
                          & F.col("tipo").isin(config.CHANGE_ADD, config.CHANGE_CANCEL))
    last = (acc.groupBy("userid", "courseid")
            .agg(F.max_by(F.struct("tipo", "seq", "fecha_oracle"),
                          F.struct("fecha_oracle", "seq")).alias("c"))
            .select("userid", "courseid",
                    F.when(F.col("c.tipo") == config.CHANGE_ADD, F.lit(config.ROLE_STUDENT))
                    .otherwise(F.lit(config.ROLE_WITHDRAWN)).cast("bigint").alias("final_roleid"),
                    F.col("c.seq").alias("last_seq"), F.col("c.fecha_oracle").alias("last_time")))
    had = course_members(lms).withColumn("had_role", F.lit(True))
    return (last.join(had, ["userid", "courseid"], "left")
            .withColumn("had_role", F.coalesce("had_role", F.lit(False))))


def change_enrolments(outcomes: DataFrame, lms: Catalog) -> DataFrame:
    """Enrolments that accepted additions create: one active row per (user,
    course) without a course role, with the pair's first accepted addition.
    Cancellations change roles and leave enrolments alone."""
    added = outcomes.filter((F.col("estado") == config.STATUS_OK)
                            & (F.col("tipo") == config.CHANGE_ADD))
    first = added.groupBy("userid", "courseid").agg(
        F.min(F.struct("fecha_oracle", "seq")).alias("c"))
    return (first.join(course_members(lms), ["userid", "courseid"], "left_anti")
            .select("userid", "courseid", F.lit(0).alias("status"),
                    F.col("c.seq").alias("first_seq"), F.col("c.fecha_oracle").alias("first_time")))


def replace_role(lms: Catalog, final: DataFrame) -> DataFrame:
    """Role assignments after the withdrawals in ``final``: student roles of
    each withdrawn (user, course) removed, and one withdrawn role added
    unless the pair holds one already.  New ids collide with no old id."""
    ra = lms.role_assignment
    gone = final.filter(F.col("final_roleid") == config.ROLE_WITHDRAWN).select(
        "userid", "courseid")
    course_rows = F.col("contextlevel") == config.CONTEXT_COURSE
    keep = ra.join(gone.withColumnRenamed("courseid", "instanceid").withColumn("_g", F.lit(True)),
                   ["userid", "instanceid"], "left")
    keep = keep.filter(~(F.coalesce("_g", F.lit(False)) & course_rows
                         & (F.col("roleid") == config.ROLE_STUDENT))).drop("_g")
    holds9 = (ra.filter(course_rows & (F.col("roleid") == config.ROLE_WITHDRAWN))
              .select("userid", F.col("instanceid").alias("courseid")).distinct())
    add = (gone.join(holds9, ["userid", "courseid"], "left_anti")
           .join(course_contexts(lms), "courseid", "left"))
    add = with_fresh_ids(add, ra).select(
        "id", F.lit(config.ROLE_WITHDRAWN).cast("bigint").alias("roleid"), "contextid",
        F.lit(config.CONTEXT_COURSE).cast("bigint").alias("contextlevel"),
        F.col("courseid").alias("instanceid"), "userid",
        F.lit("enrol_manual").alias("component"))
    cols = ["id", "roleid", "contextid", "contextlevel", "instanceid", "userid", "component"]
    return keep.select(*cols).unionByName(add)


def roles_in_question(roles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What a run asks of the role assignments, gathered in one pass over them.

    The roles of each (user, course) in ``outcomes`` and of every teacher keep
    their user.  All others are one row per course and role without a user, with
    the least context id and the greatest id, which new assignments need.
    """
    pairs = (outcomes.filter(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
             .select("userid", F.col("courseid").alias("instanceid")).distinct()
             .withColumn("_named", F.lit(True)))
    in_course = F.col("contextlevel") == config.CONTEXT_COURSE
    keeps_user = F.col("_named") | (F.col("roleid") == config.ROLE_TEACHER)
    return (roles.join(pairs, ["userid", "instanceid"], "left")
            .groupBy("contextlevel", F.when(in_course, F.col("instanceid")).alias("instanceid"),
                     "roleid", F.when(in_course & keeps_user, F.col("userid")).alias("userid"))
            .agg(F.min("contextid").alias("contextid"), F.max("id").alias("id")))


def apply_final_roles(lms: Catalog, final: DataFrame, now_epoch: int,
                      known: DataFrame | None = None) -> DataFrame:
    """Role assignments with each pair's final role: withdrawals as in
    ``replace_role``; additions remove a withdrawn role and add a student
    role unless the pair holds one.  ``known``: the ``roles_in_question``,
    if the caller has them; they spare further passes over all roles."""
    ra = lms.role_assignment
    known = ra if known is None else known
    course_rows = F.col("contextlevel") == config.CONTEXT_COURSE
    pairs = final.select("userid", F.col("courseid").alias("instanceid"), "final_roleid")
    x = ra.join(pairs, ["userid", "instanceid"], "left")
    # Drop the role the final state replaces.
    drop = course_rows & (((F.col("final_roleid") == config.ROLE_WITHDRAWN)
                           & (F.col("roleid") == config.ROLE_STUDENT))
                          | ((F.col("final_roleid") == config.ROLE_STUDENT)
                             & (F.col("roleid") == config.ROLE_WITHDRAWN)))
    kept = x.filter(~F.coalesce(drop, F.lit(False))).select(*ra.columns)
    held = (known.filter(course_rows)
            .select("userid", F.col("instanceid").alias("courseid"),
                    F.col("roleid").alias("final_roleid")).distinct())
    add = (final.select("userid", "courseid", "final_roleid")
           .join(held, ["userid", "courseid", "final_roleid"], "left_anti")
           .join(course_contexts(lms.with_table("role_assignment", known)), "courseid", "left"))
    add = with_fresh_ids(add, known).select(
        "id", F.col("final_roleid").alias("roleid"), "contextid",
        F.lit(config.CONTEXT_COURSE).cast("bigint").alias("contextlevel"),
        F.col("courseid").alias("instanceid"), "userid",
        F.lit(now_epoch).cast("bigint").alias("timemodified"),
        F.lit(0).cast("bigint").alias("modifierid"), F.lit("enrol_manual").alias("component"),
        F.lit(0).cast("bigint").alias("itemid"))
    return kept.unionByName(add)


def apply_changes_legacy(lms: Catalog, outcomes: DataFrame, now_epoch: int) -> DataFrame:
    """Role assignments under the legacy enrolment fold, for comparison.

    There a cancellation deletes the pair's student roles and inserts one
    withdrawn role, every time; an addition inserts a student role (and an
    enrolment) only when the user has no enrolment yet.  Folded per
    (user, course): only the first addition can take effect, and only for a
    user without a prior course role; its student role survives only if no
    cancellation follows it; each cancellation leaves one withdrawn role.
    The fixed behaviour is ``apply_changes`` with ``apply_final_roles``.
    """
    ra = lms.role_assignment
    acc = outcomes.filter((F.col("estado") == config.STATUS_OK)
                          & F.col("tipo").isin(config.CHANGE_ADD, config.CHANGE_CANCEL))
    key = F.struct("fecha_oracle", "seq")
    is_add = F.col("tipo") == config.CHANGE_ADD
    folds = (acc.groupBy("userid", "courseid")
             .agg(F.min(F.when(is_add, key)).alias("first_add"),
                  F.max(F.when(~is_add, key)).alias("last_cancel"),
                  F.count_if(~is_add).alias("cancels")))
    had = course_members(lms).withColumn("had_role", F.lit(True))
    folds = folds.join(had, ["userid", "courseid"], "left")
    effective = F.col("first_add").isNotNull() & F.col("had_role").isNull()
    keeps_student = effective & ((F.col("cancels") == 0)
                                 | (F.col("first_add") > F.col("last_cancel")))
    cancelled = (folds.filter(F.col("cancels") > 0)
                 .select("userid", F.col("courseid").alias("instanceid"))
                 .withColumn("_c", F.lit(True)))
    course_rows = F.col("contextlevel") == config.CONTEXT_COURSE
    kept = (ra.join(cancelled, ["userid", "instanceid"], "left")
            .filter(~(F.coalesce("_c", F.lit(False)) & course_rows
                      & (F.col("roleid") == config.ROLE_STUDENT)))
            .select(*ra.columns))
    students = folds.filter(keeps_student).select(
        "userid", "courseid", F.lit(config.ROLE_STUDENT).cast("bigint").alias("roleid"))
    withdrawn = folds.filter(F.col("cancels") > 0).select(
        "userid", "courseid", F.lit(config.ROLE_WITHDRAWN).cast("bigint").alias("roleid"),
        F.explode(F.sequence(F.lit(1), F.col("cancels").cast("int"))).alias("_n")).drop("_n")
    add = (students.unionByName(withdrawn).join(course_contexts(lms), "courseid", "left"))
    add = with_fresh_ids(add, ra, "roleid").select(
        "id", "roleid", "contextid",
        F.lit(config.CONTEXT_COURSE).cast("bigint").alias("contextlevel"),
        F.col("courseid").alias("instanceid"), "userid",
        F.lit(now_epoch).cast("bigint").alias("timemodified"),
        F.lit(2).cast("bigint").alias("modifierid"), F.lit("").alias("component"),
        F.lit(0).cast("bigint").alias("itemid"))
    return kept.unionByName(add)


def notification_outbox(lms: Catalog, outcomes: DataFrame, test_mode: bool = False) -> DataFrame:
    """Who is told about each outcome: a processed cancellation goes to the
    student and each course teacher, a processed addition to the student,
    an addition for an unknown user and every reported group change to
    support.  Test mode sends everything to the test address."""
    ok = F.col("estado") == config.STATUS_OK
    student = (outcomes.filter(ok & F.col("tipo").isin(config.CHANGE_ADD, config.CHANGE_CANCEL))
               .select("seq", "tipo", "estado", "curso", F.lit("student").alias("recipient_kind"),
                       F.col("userid").alias("recipient_userid"), "email"))
    teachers = (lms.role_assignment
                .filter((F.col("roleid") == config.ROLE_TEACHER)
                        & (F.col("contextlevel") == config.CONTEXT_COURSE))
                .select(F.col("instanceid").alias("courseid"),
                        F.col("userid").alias("recipient_userid")).distinct()
                .join(lms.lms_user.select(F.col("id").alias("recipient_userid"),
                                          F.col("email").alias("t_email")), "recipient_userid",
                      "left"))
    teacher = (outcomes.filter(ok & (F.col("tipo") == config.CHANGE_CANCEL))
               .join(teachers, "courseid")
               .select("seq", "tipo", "estado", "curso", F.lit("teacher").alias("recipient_kind"),
                       "recipient_userid", F.col("t_email").alias("email")))
    support = (outcomes.filter(((F.col("estado") == config.STATUS_NO_USER)
                                & (F.col("tipo") == config.CHANGE_ADD))
                               | (F.col("estado") == config.STATUS_REPORTED))
               .select("seq", "tipo", "estado", "curso", F.lit("support").alias("recipient_kind"),
                       F.lit(None).cast("bigint").alias("recipient_userid"),
                       F.lit(config.SUPPORT_EMAIL).alias("email")))
    out = student.unionByName(teacher).unionByName(support)
    subject = F.concat_ws(" ", F.col("tipo"), F.lit("-"), F.col("estado"),
                          F.coalesce(F.col("curso"), F.lit("")))
    email = F.lit(config.TEST_EMAIL) if test_mode else F.col("email")
    subject = F.concat(F.lit("[PRUEBA] "), subject) if test_mode else subject
    return out.select("seq", "tipo", "recipient_kind", "recipient_userid", email.alias("email"),
                      subject.alias("subject"))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Row counts by (type, outcome), by outcome, and overall."""
    return (outcomes.groupingSets([["tipo", "estado"], ["estado"], []], "tipo", "estado")
            .agg(F.count(F.lit(1)).alias("n")))


def expire_ledger(ledger: DataFrame, now: dt.datetime,
                  days: int = config.LEDGER_RETENTION_DAYS) -> DataFrame:
    """Keep entries processed at most ``days`` days before ``now``."""
    bound = F.lit(now - dt.timedelta(days=days)).cast("timestamp_ntz")
    return ledger.filter(F.col("processed_at") >= bound)


OUTCOME_COLUMNS = ["seq", "tipo", "username", "nombre", "email", "idgrupo", "curso",
                   "fecha_oracle", "estado"]


def process_changes(lms: Catalog, state: StateStore | None, now: dt.datetime,
                    cursor: dt.datetime | None = None, dry_run: bool = False,
                    test_mode: bool = False, programme: str | None = None,
                    types: tuple[str, ...] | None = None, legacy: bool = False) -> DataFrame:
    """Plan one change-feed run over [cursor, now] and, unless a dry run,
    commit it: role assignments and enrolments, ledger (with successes
    appended and old entries expired), outbox and the new cursor, as one
    state version.  ``programme`` and ``types`` narrow the feed (one
    programme's cancellations only, say).  ``legacy`` folds the changes
    into roles with the legacy fold.  Returns the run's outcomes."""
    ledger = state.read("ledger") if state is not None else None
    saved = state.read("cursor") if state is not None else None
    if cursor is None and saved is not None:
        cursor = saved.first()["cursor"]
    feed = read_since(lms, now, cursor, programme, types)
    roles = state.read("role_assignment") if state is not None else None
    cur = lms if roles is None else lms.with_table("role_assignment", roles)
    outcomes = classify_changes(cur, feed, ledger, dry_run)
    if dry_run or state is None:
        return outcomes.select(*OUTCOME_COLUMNS)
    outcomes = state.stage("outcomes", outcomes.withColumn(
        "run_at", F.lit(now).cast("timestamp_ntz")))
    now_epoch = local_wallclock_epoch(now)
    known = state.stage("roles_in_question", roles_in_question(cur.role_assignment, outcomes))
    brief = cur.with_table("role_assignment", known)
    final = state.stage("final_roles", apply_changes(outcomes, brief))
    successes = (outcomes.filter(F.col("estado").isin(*SUCCESS))
                 .select("idgrupo", "username", "tipo", F.col("fecha_oracle").alias("event_time"),
                         F.lit(now).cast("timestamp_ntz").alias("processed_at")))
    old = ledger if ledger is not None else lms.spark.createDataFrame([], LEDGER_SCHEMA)
    new_ledger = expire_ledger(old.unionByName(successes), now)
    enrolments, earlier = change_enrolments(outcomes, brief), state.read("enrolment")
    version = (state.version() or 0) + 1
    state.commit(version, {
        "enrolment": enrolments if earlier is None else earlier.unionByName(enrolments),
        "role_assignment": (apply_changes_legacy(cur, outcomes, now_epoch) if legacy
                            else apply_final_roles(cur, final, now_epoch, known)),
        "ledger": new_ledger,
        "outbox": notification_outbox(brief, outcomes, test_mode),
        "cursor": lms.spark.range(0, 1, numPartitions=1).select(
            F.lit(now.isoformat()).cast("timestamp_ntz").alias("cursor")),
    })
    return state.read("outcomes").select(*OUTCOME_COLUMNS)


# Default runs over a snapshot folder.

def process_changes_run(spark: SparkSession, root: str) -> DataFrame:
    """Live change-feed run over the whole term from an empty ledger."""
    store = StateStore(spark, fresh_dir(spark, "process_changes"))
    return process_changes(Catalog(spark, root), store, TERM_NOW, TERM_CURSOR)


def _whole_feed_outcomes(lms: Catalog) -> DataFrame:
    return classify_changes(lms, lms.registrar_change, None, dry_run=False)


def apply_changes_run(spark: SparkSession, root: str) -> DataFrame:
    """Final roles after the whole feed, live, from an empty ledger."""
    lms = Catalog(spark, root)
    return apply_changes(_whole_feed_outcomes(lms), lms)


def change_enrolments_run(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments that the whole feed creates, stored in the same version as
    the role assignments."""
    lms = Catalog(spark, root)
    store = StateStore(spark, fresh_dir(spark, "change_enrolments"))
    outcomes = _whole_feed_outcomes(lms)
    store.commit(1, {
        "enrolment": change_enrolments(outcomes, lms),
        "role_assignment": apply_final_roles(lms, apply_changes(outcomes, lms),
                                             local_wallclock_epoch(TERM_NOW)),
    })
    return store.read("enrolment")


def replace_role_run(spark: SparkSession, root: str) -> DataFrame:
    """Role-assignment snapshot after the whole feed's withdrawals."""
    lms = Catalog(spark, root)
    return replace_role(lms, apply_changes(_whole_feed_outcomes(lms), lms))


def notification_outbox_run(spark: SparkSession, root: str) -> DataFrame:
    """Outbox of a live whole-feed run."""
    lms = Catalog(spark, root)
    return notification_outbox(lms, _whole_feed_outcomes(lms))


def run_summary_run(spark: SparkSession, root: str) -> DataFrame:
    """Summary of a live whole-feed run."""
    return run_summary(_whole_feed_outcomes(Catalog(spark, root)))


def read_since_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole term's window of the change feed."""
    return read_since(Catalog(spark, root), TERM_NOW, TERM_CURSOR).select(
        "seq", "idgrupo", "numerodocumento", "valortipo", "fechacreacion")


def skip_processed_run(spark: SparkSession, root: str) -> DataFrame:
    """Idempotency flags of the whole feed against an empty ledger."""
    lms = Catalog(spark, root)
    return skip_processed(lms.registrar_change, None).select(
        "seq", "idgrupo", F.col("username").alias("numerodocumento"),
        F.col("tipo").alias("valortipo"), F.col("event_time").alias("fechacreacion"),
        "processed")


def ledger_from_feed(lms: Catalog) -> DataFrame:
    """A ledger of every distinct feed key, processed an hour after it
    happened (a stand-in built from the feed itself)."""
    return (feed_rows(lms.registrar_change).select(*KEY).distinct()
            .withColumn("processed_at", F.col("event_time") + F.expr("INTERVAL 1 HOUR")))


def expire_ledger_run(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries kept at the end of the term's first weeks of changes,
    published as a new ledger version over the full one."""
    lms = Catalog(spark, root)
    store = StateStore(spark, fresh_dir(spark, "expire_ledger"))
    store.commit(1, {"ledger": ledger_from_feed(lms)})
    store.commit(2, {"ledger": expire_ledger(store.read("ledger"), dt.datetime(2025, 2, 10))})
    return store.read("ledger")
