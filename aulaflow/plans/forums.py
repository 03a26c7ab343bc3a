"""How long students wait in forums until a teacher answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.operators.activities import activity_catalog
from aulaflow.sources.catalog import Catalog


def forum_response(lms: Catalog) -> DataFrame:
    """Per course with a student's post: posts, those answered by a later post of the
    course's staff in the same discussion, and the median and longest wait."""
    role = F.col("roleid")
    people = (lms.role_assignment.filter(
        (F.col("contextlevel") == config.CONTEXT_COURSE)
        & role.isin(*config.STAFF_ROLES, *config.WITHDRAWABLE_ROLES))
        .groupBy("userid", F.col("instanceid").alias("courseid"))
        .agg(F.max(role.isin(*config.STAFF_ROLES)).alias("staff")))
    forums = activity_catalog(lms, ("forum",)).select("courseid", "instance")
    posts = (lms.activity_submission.filter("module = 'forum'")
             .select("instance", "userid", "discussion", F.col("timecreated").alias("time"))
             .join(forums, "instance").join(people, ["userid", "courseid"]))
    # From the latest post back, the last staff post seen at a greater time is the next one.
    later = (Window.partitionBy("courseid", "instance", "discussion").orderBy(F.desc("time"))
             .rangeBetween(Window.unboundedPreceding, -1))
    answer = F.min(F.when(F.col("staff"), F.col("time"))).over(later)
    # A post without a discussion has no answer and needs no window.
    waits = (posts.filter("discussion IS NOT NULL").withColumn("wait", answer - F.col("time"))
             .unionByName(posts.filter("discussion IS NULL").withColumn("wait", F.lit(None).cast("bigint"))))
    return waits.filter("NOT staff").groupBy("courseid").agg(
        F.count(F.lit(1)).alias("publicaciones"), F.count("wait").alias("respondidas"),
        F.count_if(F.col("wait").isNull()).alias("sin_respuesta"),
        F.median("wait").alias("mediana_espera"), F.max("wait").alias("mayor_espera"))


def forum_response_run(spark: SparkSession, root: str) -> DataFrame:
    """Response times of every course's forums."""
    return forum_response(Catalog(spark, root))
