"""When newly enrolled students first opened their course, as a stream.

One query reads the change feed and the log together.  A row of either counts if its time is
at most ``LATENESS`` behind the greatest one of its table so far, in the order of arrival
numbers; so batches, their mixture and restarts do not change the result.

State is bounded by that rule.  An addition leaves it, with or without a first view, once
the log is so far on that no view in its week can count any more.  Views and the keys of
processed changes leave it once no addition of their time can count any more.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import epoch_to_local
from aulaflow.operators.views import ACCESS_TARGETS
from aulaflow.plans.change_feed import SUCCESS, classify_changes
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.schemas import SCHEMAS
from aulaflow.streaming.weekly_access import running_max

LATENESS = dt.timedelta(days=7)
WAIT = dt.timedelta(days=7)  # for the first view, both ends included
_US = 10**6
_FOUND = "seq bigint, userid bigint, courseid bigint, agregado timestamp_ntz, primer_ingreso timestamp_ntz"
_LOG = ("id", "action", "target", "userid", "courseid", "timecreated")
_CHANGE = ("seq", "idgrupo", "numerodocumento", "valortipo", "fechacreacion", "nombres", "apellidos")


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def on_time(rows: DataFrame, number: str, time: Column, carried: int | None) -> DataFrame:
    """The first copies of the rows that count."""
    keyed = rows.withColumns({"id": F.col(number), "timecreated": _micros(time)})
    late = F.col("timecreated") < F.col("run_max") - int(LATENESS.total_seconds()) * _US
    return running_max(keyed, carried).filter(~late & ~F.col("repeat")).drop("run_max", "repeat")


class FirstAccessSink:
    """``foreachBatch`` handler; batch ``n`` commits state version ``n + 1``."""

    def __init__(self, lms: Catalog, state_dir: str):
        self.lms = lms
        self.store = StateStore(lms.spark, state_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, spark = self.store, self.lms.spark
        if (store.version() or 0) >= batch_id + 1:
            return  # replay of a committed batch
        # All rows of the log are kept and sorted, so they carry a flag instead of texts.
        is_view = (F.col("action") == "viewed") & F.col("target").isin(*ACCESS_TARGETS)
        batch = batch.select(*_CHANGE, "id", "userid", "courseid", is_view.alias("is_view"),
                             epoch_to_local("timecreated").alias("local")).persist()
        changes = batch.filter("seq IS NOT NULL").select(*_CHANGE)
        log = batch.filter("id IS NOT NULL").select("id", "userid", "courseid", "is_view", "local")
        marks = store.read("marks")
        change_mark, log_mark = marks.first() if marks is not None else (None, None)

        outcomes = store.stage("batch_outcomes", classify_changes(
            self.lms, changes, store.read("ledger"), dry_run=False))
        accepted = outcomes.filter((F.col("estado") == config.STATUS_OK)
                                   & (F.col("tipo") == config.CHANGE_ADD)).select("seq", "userid", "courseid")
        counted = on_time(changes.select("seq", "fechacreacion"), "seq", F.col("fechacreacion"), change_mark)
        added = (counted.join(accepted.distinct(), "seq").select(
            "seq", "userid", "courseid", F.col("fechacreacion").alias("agregado"),
            F.lit(None).cast("timestamp_ntz").alias("primer_ingreso")))
        # Numbers and times of the log order all its rows; only views go on.
        views = (on_time(log, "id", F.col("local"), log_mark)
                 .filter("is_view").select("userid", "courseid", "local"))
        waiting = self._with(store.read("waiting"), added)
        recent = store.stage("batch_views", self._with(store.read("views"), views))

        tops = changes.agg(F.max(_micros(F.col("fechacreacion")))).first()[0], log.agg(
            F.max(_micros(F.col("local")))).first()[0]
        change_mark, log_mark = [max((x for x in pair if x is not None), default=None)
                                 for pair in zip((change_mark, log_mark), tops)]
        first = (waiting.select("seq", "userid", "courseid", "agregado").join(recent, ["userid", "courseid"])
                 .filter(F.col("local").between(F.col("agregado"), F.col("agregado") + F.lit(WAIT)))
                 .groupBy("seq").agg(F.min("local").alias("local")))
        waiting = store.stage("matched", waiting.join(first, "seq", "left").select(
            "seq", "userid", "courseid", "agregado", F.least("primer_ingreso", "local").alias("primer_ingreso")))
        open_ = self._still(waiting, "agregado", log_mark, WAIT)
        waiting.join(open_.select("seq"), "seq", "left_anti").write.mode("overwrite").parquet(
            os.path.join(store.path, "answers", f"batch={batch_id}"))
        keys = outcomes.filter(F.col("estado").isin(*SUCCESS)).select(
            "idgrupo", "username", "tipo", F.col("fecha_oracle").alias("event_time"))
        store.commit(batch_id + 1, {
            "waiting": open_,
            "views": self._still(recent, "local", change_mark),
            "ledger": self._still(self._with(store.read("ledger"), keys), "event_time", change_mark),
            "marks": spark.createDataFrame([(change_mark, log_mark)], "change bigint, log bigint"),
        })
        batch.unpersist()

    @staticmethod
    def _with(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if stored is None else stored.unionByName(new)

    @staticmethod
    def _still(rows: DataFrame, time: str, mark: int | None, wait: dt.timedelta = dt.timedelta()) -> DataFrame:
        """Rows that a later one, at most ``LATENESS`` behind ``mark``, can still concern."""
        if mark is None:
            return rows
        bound = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=mark) - LATENESS - wait
        return rows.filter(F.col(time) >= F.lit(bound).cast("timestamp_ntz"))

    def result(self) -> DataFrame:
        """Additions of committed batches: settled ones, and those that still wait."""
        spark, v = self.store.spark, self.store.version() or 0
        waiting = self.store.read("waiting", spark.createDataFrame([], _FOUND))
        if not v:
            return waiting
        path = os.path.join(self.store.path, "answers")
        settled = spark.read.option("basePath", path).parquet(path).filter(F.col("batch") < v).drop("batch")
        return settled.unionByName(waiting)


def stream_first_access(spark: SparkSession, root: str, changes: str, log: str, state_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the files at ``changes`` and ``log`` until they are processed
    (restartable from ``state_dir``); one row per counted addition."""
    reader = {name: spark.readStream.schema(SCHEMAS[name]) for name in ("registrar_change", "event_log")}
    if files_per_batch:
        reader = {k: r.option("maxFilesPerTrigger", files_per_batch) for k, r in reader.items()}
    both = reader["registrar_change"].parquet(changes).unionByName(
        reader["event_log"].parquet(log).select(*_LOG), allowMissingColumns=True)
    sink = FirstAccessSink(Catalog(spark, root), os.path.join(state_dir, "state"))
    q = (both.writeStream.foreachBatch(sink)
         .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sink.result()


def stream_first_access_run(spark: SparkSession, root: str) -> DataFrame:
    """The stream over a snapshot's change feed and log, from fresh state."""
    return stream_first_access(
        spark, root, os.path.join(root, "registrar_change*.parquet"),
        os.path.join(root, "event_log*.parquet"), fresh_dir(spark, "stream_first_access"))
