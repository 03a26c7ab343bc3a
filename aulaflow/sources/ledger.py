"""The change jobs' pipe-delimited ledgers.

Two layouts exist: the change feed's idempotency ledger
(group|user|type|event time|processed time) and the withdrawal job's
(time|user|group|action).  Reading keeps lines with every field present and
types the times; shorter lines (a partial write, a blank line) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.functions.text import strip
from aulaflow.sources.catalog import Catalog

# Field names of each layout, in file order.
LAYOUTS = {
    "changes": ("idgrupo", "username", "tipo", "event_time", "processed_at"),
    "withdrawals": ("processed_at", "username", "idgrupo", "action"),
}
COLUMNS = ("idgrupo", "username", "tipo", "event_time", "processed_at", "action")
TIME_FIELDS = ("event_time", "processed_at")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_ledger(lines: DataFrame) -> DataFrame:
    """Typed rows of ledger lines (layout, line), both layouts in one table;
    fields that a layout lacks, and times that cannot be read, are NULL."""
    def value(name: str):
        places = [(layout, fields.index(name)) for layout, fields in LAYOUTS.items()
                  if name in fields]
        raw = strip(F.coalesce(*[F.when(F.col("layout") == layout, F.get("parts", F.lit(at)))
                                 for layout, at in places]))
        return (F.try_to_timestamp(raw, F.lit(TIME_FORMAT)).cast("timestamp_ntz")
                if name in TIME_FIELDS else raw).alias(name)

    whole = F.lit(False)
    for layout, fields in LAYOUTS.items():
        whole |= (F.col("layout") == layout) & (F.size("parts") >= len(fields))
    return (lines.select("layout", F.split("line", r"\|", -1).alias("parts")).where(whole)
            .select("layout", *[value(c) for c in COLUMNS]))


def read_ledger(spark: SparkSession, path: str, layout: str = "changes") -> DataFrame:
    """Typed rows of the ledger text file at ``path``."""
    lines = spark.read.text(path).select(F.lit(layout).alias("layout"), F.col("value").alias("line"))
    return parse_ledger(lines).select(*LAYOUTS[layout])


def read_ledger_run(spark: SparkSession, root: str) -> DataFrame:
    """Every complete entry of the stored ledger lines."""
    return parse_ledger(Catalog(spark, root).ledger_line)


def ledger_lines(ledger: DataFrame, layout: str = "changes") -> DataFrame:
    """The ledger as text lines of ``layout`` (one ``value`` column)."""
    fields = LAYOUTS[layout]
    cols = [F.date_format(F.col(f), TIME_FORMAT) if f in TIME_FIELDS else F.col(f)
            for f in fields]
    return ledger.select(F.concat_ws("|", *cols).alias("value"))


def write_ledger(ledger: DataFrame, path: str, layout: str = "changes") -> None:
    """Write the ledger as pipe-delimited text for jobs that read that form."""
    ledger_lines(ledger, layout).write.mode("errorifexists").text(path)
