"""Same-day withdrawals: the registrar's cancellations of a day turn the
cancelled students' course roles into the withdrawn role, in place.

A live run commits the updated role assignments and the day's ledger of
handled pairs (misses included) as one state version; a dry run writes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import full_name, strip
from aulaflow.functions.time import local_wallclock_epoch
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog


def process_withdrawals(lms: Catalog, first_day: dt.date, last_day: dt.date | None = None,
                        handled: DataFrame | None = None, dry_run: bool = False) -> DataFrame:
    """Cancellations of each day turned into withdrawn roles.

    For every day in [first_day, last_day], that day's cancellations (pairs
    of trimmed document and group, once each, minus pairs already handled
    that day) match the course by ``idnumber`` and the user by
    ``username``; each matched student-like course role is reported once,
    on the first day that withdraws it (after that it is role 9).
    """
    last_day = last_day or first_day
    f = F.col("fechacreacion")
    lo = dt.datetime.combine(first_day, dt.time())
    hi = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    c = (lms.registrar_change
         .filter((F.col("valortipo") == config.CHANGE_CANCEL)
                 & (f >= F.lit(lo).cast("timestamp_ntz")) & (f < F.lit(hi).cast("timestamp_ntz")))
         .select(F.to_date(f).alias("day"), strip("numerodocumento").alias("documento"),
                 strip("idgrupo").alias("idgrupo")).distinct())
    if handled is not None:
        c = c.join(handled.select("day", "documento", "idgrupo"),
                   ["day", "documento", "idgrupo"], "left_anti")
    users = lms.lms_user.select(F.col("id").alias("usuario_id"),
                                F.col("username").alias("documento"),
                                full_name("firstname", "lastname").alias("nombre_completo"))
    courses = lms.lms_course.select(F.col("id").alias("curso_id"),
                                    F.col("idnumber").alias("idgrupo"),
                                    F.col("fullname").alias("curso_nombre"))
    ra = (lms.role_assignment
          .filter((F.col("contextlevel") == config.CONTEXT_COURSE)
                  & F.col("roleid").isin(list(config.WITHDRAWABLE_ROLES)))
          .select(F.col("id").alias("id_asignacion_rol"), F.col("userid").alias("usuario_id"),
                  F.col("instanceid").alias("curso_id"), "roleid"))
    matched = c.join(users, "documento").join(courses, "idgrupo").join(ra,
                                                                       ["usuario_id", "curso_id"])
    first = (matched.groupBy("id_asignacion_rol")
             .agg(F.min_by(F.struct(*[x for x in matched.columns if x != "id_asignacion_rol"]),
                           F.struct("day", "documento", "idgrupo")).alias("m"))
             .select("id_asignacion_rol", "m.*"))
    return first.select(
        "documento", "idgrupo", "usuario_id", "nombre_completo", "curso_id", "curso_nombre",
        F.col("roleid").cast("string").alias("rol_actual"), "id_asignacion_rol",
        (F.lit(None) if dry_run else F.lit(config.WITHDRAWN_OK)).cast("string")
        .alias("resultado"), "day")


def update_role(lms: Catalog, ids: DataFrame, run_epoch: int,
                role: int = config.ROLE_WITHDRAWN) -> DataFrame:
    """Role assignments with the given ids changed to ``role`` in place."""
    hit = ids.select(F.col("id_asignacion_rol").alias("id")).distinct().withColumn("_hit",
                                                                                   F.lit(True))
    x = lms.role_assignment.join(hit, "id", "left")
    is_hit = F.coalesce("_hit", F.lit(False))
    return x.select("id", F.when(is_hit, F.lit(role)).otherwise(F.col("roleid")).cast("bigint")
                    .alias("roleid"), "contextid", "contextlevel", "instanceid", "userid",
                    F.when(is_hit, F.lit(run_epoch)).otherwise(F.col("timemodified"))
                    .cast("bigint").alias("timemodified"), "modifierid", "component", "itemid")


def process_withdrawals_job(spark: SparkSession, root: str, state_dir: str,
                            first_day: dt.date, last_day: dt.date | None = None,
                            dry_run: bool = False) -> DataFrame:
    """Plan and (unless a dry run) commit withdrawals: role assignments
    updated in place and every handled pair, misses included, appended to
    the daily ledger."""
    lms = Catalog(spark, root)
    store = StateStore(spark, state_dir)
    handled = store.read("daily_ledger")
    roles = store.read("role_assignment")
    cur = lms if roles is None else lms.with_table("role_assignment", roles)
    out = process_withdrawals(cur, first_day, last_day, handled, dry_run)
    if dry_run:
        return out.drop("day")
    last_day = last_day or first_day
    run_at = dt.datetime.combine(last_day, dt.time(23, 59, 59))
    f = F.col("fechacreacion")
    pairs = (lms.registrar_change
             .filter((F.col("valortipo") == config.CHANGE_CANCEL)
                     & (F.to_date(f) >= F.lit(first_day)) & (F.to_date(f) <= F.lit(last_day)))
             .select(F.to_date(f).alias("day"), strip("numerodocumento").alias("documento"),
                     strip("idgrupo").alias("idgrupo")).distinct()
             .withColumn("processed_at", F.lit(run_at).cast("timestamp_ntz")))
    old = handled if handled is not None else pairs.limit(0)
    store.commit((store.version() or 0) + 1, {
        "role_assignment": update_role(cur, out, local_wallclock_epoch(run_at)),
        "withdrawals": out,
        "daily_ledger": old.unionByName(pairs.join(old.select("day", "documento", "idgrupo"),
                                                   ["day", "documento", "idgrupo"], "left_anti")),
    })
    return store.read("withdrawals").drop("day")


# Default runs over a snapshot folder.

def process_withdrawals_run(spark: SparkSession, root: str) -> DataFrame:
    """Live withdrawals for every day of the term, day by day in effect."""
    return process_withdrawals_job(spark, root, fresh_dir(spark, "process_withdrawals"),
                                   config.TERM_START, config.TERM_END)


def update_role_run(spark: SparkSession, root: str) -> DataFrame:
    """Role assignments after the term's withdrawals, updated in place."""
    lms = Catalog(spark, root)
    ids = process_withdrawals(lms, config.TERM_START, config.TERM_END)
    run_at = dt.datetime.combine(config.TERM_END, dt.time(23, 59, 59))
    return update_role(lms, ids, local_wallclock_epoch(run_at)).select(
        "id", "roleid", "contextid", "userid", "timemodified")
