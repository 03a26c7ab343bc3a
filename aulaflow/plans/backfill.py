"""The registrar's change job replayed over a term, one run a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.plans.change_feed import process_changes
from aulaflow.runtime import fresh_dir, no_broadcasts
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.registrar import term_filter

_MIDNIGHT, _DAY = dt.time(), dt.timedelta(days=1)


def change_job_backfill(lms: Catalog, state: StateStore, prefix: str = config.TERM_PREFIX,
                        level: str = config.TERM_LEVEL,
                        excluded_id: str | None = config.EXCLUDED_PERIOD_ID,
                        runs: int | None = None) -> DataFrame:
    """Run the change job at 00:00 of each day from the one after the first
    eligible change to the one after the last, over the day before.

    Every run is one version of ``state``, so a replay that stopped goes on
    after the last committed run; ``runs`` stops it after that many.  A run reads
    its day of the feed, the current roles and a ledger of a few days, so its cost
    does not depend on how many runs came before.  Returns the runs' rows by type
    and outcome; a run without changes has one row.
    """
    feed = lms.registrar_change.filter(term_filter(prefix, level, excluded_id))
    at = F.col("fechacreacion")
    # One row per day of the term.  Midnight belongs to the run at that time as well.
    found = feed.groupBy(F.to_date(at).alias("day")).agg(
        F.max(at == F.to_date(at).cast("timestamp_ntz")).alias("midnight")).collect()
    if not found:
        return _totals(lms.spark, None, [])
    busy = {r["day"] + _DAY for r in found} | {r["day"] for r in found if r["midnight"]}
    first, last = min(r["day"] for r in found) + _DAY, max(r["day"] for r in found) + _DAY
    days = [first + _DAY * i for i in range((last - first).days + 1)]

    saved = state.read("cursor")
    done = saved.first()["cursor"].date() if saved is not None else dt.date.min
    eligible = lms.with_table("registrar_change", feed)
    for day in [d for d in days if d > done][:runs]:
        now = dt.datetime.combine(day, _MIDNIGHT)
        if day in busy:
            with no_broadcasts(lms.spark):
                process_changes(eligible, state, now, now - _DAY)
        else:
            state.commit((state.version() or 0) + 1, {
                "cursor": lms.spark.createDataFrame([(now,)], "cursor timestamp_ntz")})
        done = day
    return _totals(lms.spark, state.history("outcomes"), [d for d in days if d <= done])


def _totals(spark: SparkSession, outcomes: DataFrame | None, days: list[dt.date]) -> DataFrame:
    runs = spark.createDataFrame([(d,) for d in days], "run_date date")
    if outcomes is None:
        outcomes = spark.createDataFrame([], "run_at timestamp_ntz, tipo string, estado string")
    n = outcomes.groupBy(F.to_date("run_at").alias("run_date"), "tipo", "estado").agg(
        F.count(F.lit(1)).alias("n"))
    empty = F.col("n").isNull()
    return runs.join(n, "run_date", "left").select(
        "run_date", F.when(empty, "-").otherwise(F.col("tipo")).alias("tipo"),
        F.when(empty, config.STATUS_NO_ROWS).otherwise(F.col("estado")).alias("estado"),
        F.coalesce("n", F.lit(0)).alias("n"))


def change_job_backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the default term into fresh state."""
    return change_job_backfill(Catalog(spark, root),
                               StateStore(spark, fresh_dir(spark, "change_job_backfill")))
