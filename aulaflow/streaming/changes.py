"""The change feed as a restartable Structured Streaming query.

Each micro-batch is classified exactly as a batch run of the change job
would classify it, against the ledger of every success of earlier batches
(no window, no expiry: a replayed row must still read as already
processed).  Per batch, the new role assignments and each (user, course)'s
last applied change are committed as one state version keyed by the batch
id; the ledger, outcomes and outbox grow by one append-only part per batch
that becomes visible with that version.  A retried batch is harmless and a
restart resumes from the checkpoint without loss or repeats.  Role
assignments that a batch does not change keep their ids and times.  A change
older than the last one applied to its (user, course) cannot undo it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.functions.time import local_wallclock_epoch
from aulaflow.plans.change_feed import (OUTCOME_COLUMNS, SUCCESS, apply_changes,
                                        apply_final_roles, change_enrolments, classify_changes,
                                        notification_outbox)
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from aulaflow.sources.schemas import SCHEMAS


def merge_final_roles(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per (user, course), the change with the greatest (event time, seq)."""
    both = new if old is None else old.unionByName(new)
    best = F.max_by(F.struct("final_roleid", "last_seq", "last_time", "had_role"),
                    F.struct("last_time", "last_seq"))
    return (both.groupBy("userid", "courseid").agg(best.alias("b"))
            .select("userid", "courseid", "b.*"))


class ChangeFeedSink:
    """``foreachBatch`` handler of the change feed; batch ``n`` commits
    state version ``n + 1``."""

    def __init__(self, lms: Catalog, state_dir: str, test_mode: bool = False):
        self.lms = lms
        self.store = StateStore(lms.spark, state_dir)
        self.test_mode = test_mode

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if (store.version() or 0) >= batch_id + 1:
            return  # replay of a committed batch
        ledger = self._committed("ledger")
        outcomes = classify_changes(self.lms, batch, ledger, dry_run=False).persist()
        changed = apply_changes(outcomes, self.lms)
        final = merge_final_roles(store.read("final_roles"), changed)
        # Only pairs whose newest change came with this batch touch the stored roles.
        newest = final.join(changed, ["userid", "courseid", "last_seq", "last_time"], "left_semi")
        roles = store.read("role_assignment")
        stored = self.lms if roles is None else self.lms.with_table("role_assignment", roles)
        enrolments, earlier = change_enrolments(outcomes, self.lms), store.read("enrolment")
        if earlier is not None:
            enrolments = earlier.unionByName(
                enrolments.join(earlier, ["userid", "courseid"], "left_anti"))
        run_at = outcomes.agg(F.max("fecha_oracle")).first()[0] or dt.datetime(1970, 1, 1)
        successes = (outcomes.filter(F.col("estado").isin(*SUCCESS))
                     .select("idgrupo", "username", "tipo",
                             F.col("fecha_oracle").alias("event_time"),
                             F.lit(run_at).cast("timestamp_ntz").alias("processed_at")))
        # Append-only parts, one folder per batch (overwritten by a retry),
        # visible once the batch's version is committed.
        parts = {"ledger": successes, "outcomes": outcomes.select(*OUTCOME_COLUMNS),
                 "outbox": notification_outbox(self.lms, outcomes, self.test_mode)}
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(
                os.path.join(store.path, name, f"batch={batch_id}"))
        store.commit(batch_id + 1, {
            "final_roles": final,
            "enrolment": enrolments,
            "role_assignment": apply_final_roles(stored, newest, local_wallclock_epoch(run_at)),
        })
        outcomes.unpersist()

    def _committed(self, name: str) -> DataFrame | None:
        """Rows of the append-only table ``name`` from committed batches."""
        v = self.store.version() or 0
        if not v:
            return None
        path = os.path.join(self.store.path, name)
        return (self.store.spark.read.option("basePath", path).parquet(path)
                .filter(F.col("batch") < v).drop("batch"))

    def result(self) -> DataFrame:
        """Outcomes of every committed batch."""
        done = self._committed("outcomes")
        if done is None:
            return self.store.spark.createDataFrame(
                [], "seq bigint, tipo string, username string, nombre string, email string, "
                    "idgrupo string, curso string, fecha_oracle timestamp_ntz, estado string")
        return done.select(*OUTCOME_COLUMNS)


def stream_changes(spark: SparkSession, root: str, source: str, state_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Run the change feed at ``source`` as a stream until it is processed
    (restartable from ``state_dir``); return every outcome."""
    lms = Catalog(spark, root)
    reader = spark.readStream.schema(SCHEMAS["registrar_change"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    sink = ChangeFeedSink(lms, os.path.join(state_dir, "state"))
    q = (reader.parquet(source).writeStream.foreachBatch(sink)
         .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sink.result()


def stream_changes_run(spark: SparkSession, root: str) -> DataFrame:
    """The stream over a snapshot's change feed, from fresh state."""
    return stream_changes(spark, root, os.path.join(root, "registrar_change*.parquet"),
                          fresh_dir(spark, "stream_changes"))
