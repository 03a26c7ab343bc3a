"""Approximate dashboards over the whole log: daily active users and view
quantiles.  Both keep map-side partial sketches, so a course holding a
large share of the log still reduces to one small sketch per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.functions.time import Period, term_period
from aulaflow.operators.views import view_events
from aulaflow.sources.catalog import Catalog

# HyperLogLog++ relative standard deviation of the daily active users.
DAU_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def approx_daily_active_users(log: DataFrame, rsd: float = DAU_RSD) -> DataFrame:
    """Estimated distinct viewers per (course, local day) over the whole log."""
    return (view_events(log, None).groupBy("courseid", "day")
            .agg(F.approx_count_distinct("userid", rsd).alias("active_users")))


def approx_view_quantiles(log: DataFrame, p: Period,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per course: exact number of viewing members, and approximate median
    and 90th percentile of their distinct views in the period."""
    per_user = (view_events(log, p).groupBy("courseid", "userid")
                .agg(F.count_distinct("id").alias("views")))
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return (per_user.groupBy("courseid")
            .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
            .select("courseid", "users", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_daily_active_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users per course over the whole log of a snapshot."""
    return approx_daily_active_users(Catalog(spark, root).event_log)


def approx_view_quantiles_table(spark: SparkSession, root: str) -> DataFrame:
    """View quantiles per course over the term."""
    return approx_view_quantiles(Catalog(spark, root).event_log, term_period())
