"""Which registrar changes the jobs' ledgers show as handled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.plans.change_feed import KEY, feed_rows
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.ledger import parse_ledger

ROLE_CHANGED = "ROL_CAMBIADO"


def change_coverage(lms: Catalog) -> DataFrame:
    """One row per distinct change: its ledger entries, whether one took effect, and
    when the first did.

    Entries are summed per key before they meet the changes.  A withdrawal entry names
    no event time; it belongs to the day's cancellations of its document and group."""
    changes = feed_rows(lms.registrar_change).filter(F.col("tipo").isin(*config.CHANGE_TYPES)).select(
        *KEY, F.when(F.col("tipo") == config.CHANGE_CANCEL, F.to_date("event_time")).alias("day")).distinct()
    entries = parse_ledger(lms.ledger_line)
    processed = F.col("processed_at")
    listed = entries.filter("layout = 'changes'").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n1"), F.min(processed).alias("at1"))
    changed = F.col("action") == ROLE_CHANGED
    withdrawn = (entries.filter("layout = 'withdrawals'")
                 .groupBy("idgrupo", "username", F.to_date(processed).alias("day"))
                 .agg(F.count(F.lit(1)).alias("n2"), F.count_if(changed).alias("effective"),
                      F.min(F.when(changed, processed)).alias("at2")))
    n = {c: F.coalesce(c, F.lit(0)) for c in ("n1", "n2", "effective")}
    entradas = n["n1"] + n["n2"]
    state = (F.when(n["n1"] + n["effective"] > 0, "procesado").when(entradas > 0, "sin efecto")
             .otherwise("pendiente"))
    return (changes.join(listed, KEY, "left").join(withdrawn, ["idgrupo", "username", "day"], "left")
            .select(*KEY, entradas.alias("entradas"), state.alias("estado"),
                    F.least("at1", "at2").alias("procesado_en")))


def change_coverage_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole change feed against the stored ledgers."""
    return change_coverage(Catalog(spark, root))
