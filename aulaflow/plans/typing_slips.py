"""Accounts whose document differs from an unknown one by a single typing slip.

Two texts are one slip apart only if they are equal after leaving out at most one character
of each.  So every text is posted under itself and under each text with one character less,
and candidates meet by equality; the characters left out then tell the slip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.functions.text import strip
from aulaflow.plans.follow_up import unknown_user_candidates
from aulaflow.sources.catalog import Catalog


def _postings(texts: DataFrame, text: str, place: str) -> DataFrame:
    """Each text with each place (from 1) left out, and whole (place NULL)."""
    c, at = F.col(text), F.col(place)
    rows = texts.withColumn(place, F.explode(F.concat(
        F.array(F.lit(None).cast("int")),
        F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>")))))
    return rows.withColumn("key", F.when(at.isNull(), c).otherwise(
        F.concat(F.substring(c, F.lit(1), at - 1), F.substring(c, at + 1, F.length(c)))))


def mistyped_documents(lms: Catalog) -> DataFrame:
    """For registrar documents without an account, the live accounts one slip away: a
    character replaced, too many or too few in the document, or two neighbours swapped."""
    documents = lms.registrar_roster.select(strip("numerodocumento").alias("documento")).unionByName(
        lms.registrar_change.select(strip("numerodocumento").alias("documento"))).distinct().join(
        lms.lms_user.select(F.col("username").alias("documento")), "documento", "left_anti")
    accounts = lms.lms_user.filter("deleted = 0").select(F.col("id").alias("userid"), "username")
    i, j = F.col("i"), F.col("j")

    def char(text: str, place: Column) -> Column:
        return F.substring(F.col(text), place, F.lit(1))

    swapped = ((F.abs(i - j) == 1) & (char("documento", i) == char("username", j))
               & (char("documento", j) == char("username", i)) & (char("documento", i) != char("documento", j)))
    slip = (F.when(i.isNull() & j.isNotNull(), "falta").when(i.isNotNull() & j.isNull(), "sobra")
            .when(i == j, "cambio").when(swapped, "intercambio"))
    found = (_postings(documents, "documento", "i").join(_postings(accounts, "username", "j"), "key")
             .select("documento", "userid", "username", slip.alias("desliz"))
             .filter("desliz IS NOT NULL").distinct())
    same_name = unknown_user_candidates(lms).select("documento", "userid", F.lit(True).alias("mismo_nombre"))
    counts = found.groupBy("documento").agg(F.count(F.lit(1)).alias("candidatos"))
    return found.join(same_name, ["documento", "userid"], "left").join(counts, "documento").select(
        "documento", "userid", "username", "desliz",
        F.coalesce("mismo_nombre", F.lit(False)).alias("mismo_nombre"), "candidatos")


def mistyped_documents_run(spark: SparkSession, root: str) -> DataFrame:
    """Slips in the documents of the roster and the change feed."""
    return mistyped_documents(Catalog(spark, root))
