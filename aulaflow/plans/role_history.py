"""Which role each student held when, by the change feed, and the views in each time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import epoch_to_local
from aulaflow.plans.change_feed import classify_changes
from aulaflow.sources.catalog import Catalog


def role_ranges(outcomes: DataFrame) -> DataFrame:
    """(userid, courseid, desde, roleid) for each time a role began, by the accepted
    additions and cancellations; of changes at the same time the last one holds."""
    accepted = outcomes.filter((F.col("estado") == config.STATUS_OK)
                               & F.col("tipo").isin(config.CHANGE_ADD, config.CHANGE_CANCEL))
    pair = ["userid", "courseid"]
    at_once = accepted.groupBy(*pair, F.col("fecha_oracle").alias("desde")).agg(
        F.max_by("tipo", "seq").alias("tipo"))
    role = F.when(F.col("tipo") == config.CHANGE_ADD, config.ROLE_STUDENT).otherwise(config.ROLE_WITHDRAWN)
    before = F.lag("roleid").over(Window.partitionBy(*pair).orderBy("desde"))
    return (at_once.select(*pair, "desde", role.cast("bigint").alias("roleid"))
            .withColumn("before", before).filter("before IS NULL OR before != roleid").drop("before"))


def role_history(lms: Catalog) -> DataFrame:
    """One row per range of one role, and one before a pair's first change, with the
    distinct log views of the course in it.

    A view finds its range in the pair's own list of beginnings.  Views are keyed by
    user and course, so a course with a large share of the log is spread by its users."""
    pair = ["userid", "courseid"]
    began = role_ranges(classify_changes(lms, lms.registrar_change, None, dry_run=False))
    ranges = began.groupBy(*pair).agg(F.array_sort(F.collect_list(F.struct("desde", "roleid"))).alias("began"))

    local = epoch_to_local("timecreated")
    number = F.size(F.filter("began", lambda b: b["desde"] <= F.col("local")))
    views = (lms.event_log.filter("action = 'viewed'").select(*pair, "id", local.alias("local"))
             .join(ranges, pair).select(*pair, "id", "local", number.alias("place"))
             .groupBy(*pair, "place").agg(F.count_distinct("id").alias("vistas"),
                                          F.max("local").alias("ultima_vista")))
    first = F.struct(F.lit(None).cast("timestamp_ntz").alias("desde"), F.lit(None).cast("bigint").alias("roleid"))
    rows = ranges.select(*pair, "began", F.posexplode(F.concat(F.array(first), "began")).alias("place", "r"))
    return rows.join(views, [*pair, "place"], "left").select(
        *pair, "r.desde", F.get("began", F.col("place"))["desde"].alias("hasta"), "r.roleid",
        F.coalesce("vistas", F.lit(0)).alias("vistas"), "ultima_vista")


def role_history_run(spark: SparkSession, root: str) -> DataFrame:
    """Role history by the whole change feed."""
    return role_history(Catalog(spark, root))
