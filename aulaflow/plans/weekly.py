"""The weekly access job end to end.

Fix the Tuesday-to-Monday week before the run date, compute the day-level
view aggregate once and persist it, build the detail and summary reports
from it, route rows to audiences, and write one dated CSV folder per report
with one sub-folder per non-empty audience.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.report import sort_report
from aulaflow.functions.time import weekly_period
from aulaflow.operators.views import daily_views
from aulaflow.plans.access import access_detail, access_summary
from aulaflow.runtime import fresh_dir, materialize
from aulaflow.sinks.files import audience_column, bundle_path, write_csv
from aulaflow.sources.catalog import Catalog

REPORTS = (("detalle", access_detail), ("resumen", access_summary))
# Presentation order of each report's rows inside its audience.
ORDER = {"detalle": ("curso", "fecha", "apellidos", "nombre"),
         "resumen": ("curso", "apellidos", "nombre")}


def weekly_access_run(spark: SparkSession, root: str, out_dir: str,
                      as_of: dt.date = config.RUN_DATE,
                      audiences: dict[str, tuple[int, ...] | None] = config.ACCESS_AUDIENCES,
                      courses: list[int] | None = None) -> DataFrame:
    """Run the weekly access job; returns rows written per (report, audience)."""
    p = weekly_period(as_of)
    lms = Catalog(spark, root)
    daily = materialize(daily_views(lms.event_log, p), f"{out_dir}/_daily_views")
    rows = []
    for name, build in REPORTS:
        report = build(lms, p, courses=courses, daily=daily)
        routed = report.withColumn("audience", F.explode(audience_column("rol_id", audiences)))
        # Counted on their way into the files, so that the report is computed once.
        seen = Observation(f"{name} {uuid.uuid4().hex}")
        ordered = sort_report(routed, ("audience", *ORDER[name])).observe(
            seen, *[F.count_if(F.col("audience") == a).alias(f"n{i}") for i, a in enumerate(audiences)])
        write_csv(ordered, bundle_path(out_dir, f"acceso_{name}", p.start, p.end),
                  partition_by=["audience"])
        rows += [(name, a, p.start, p.end, seen.get[f"n{i}"]) for i, a in enumerate(audiences)]
    return spark.createDataFrame(rows, "report string, audience string, period_start date, "
                                       "period_end date, rows_written bigint")


def weekly_access_run_default(spark: SparkSession, root: str) -> DataFrame:
    """The weekly job for the default run date into a fresh folder."""
    return weekly_access_run(spark, root, fresh_dir(spark, "weekly_access_run"))
