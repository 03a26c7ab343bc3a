"""Internal mail as threads: a message that answers none, with all answers to it.

Each message points to the one it answers.  In every round a message takes over the pointer
of the one it points to, so the way to the root halves and a thread of depth ``d`` is done
after about log2(``d``) rounds.  References that run in a circle never end: what is left when
every chain must have ended leads into circles, whose lowest message then becomes a root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.operators.mail import SENDER
from aulaflow.runtime import fresh_dir, materialize
from aulaflow.sources.catalog import Catalog


def thread_roots(messages: DataFrame, folder: str) -> DataFrame:
    """(id, root, depth) for ``messages`` (id, reference); a reference to none of them
    counts as no reference.  Each round is written to ``folder``."""
    known = messages.select(F.col("id").alias("parent"))
    pointers = (messages.select("id", F.col("reference").alias("parent")).join(
        known.withColumn("exists", F.lit(True)), "parent", "left")
        .select("id", F.when(F.col("exists"), F.col("parent")).alias("parent")))
    done, part = [], 0
    while True:  # the second time only for what leads into circles
        ended, left, seen = _follow(pointers, f"{folder}/part{part}")
        done.append(ended)
        if left is None:
            break
        # Pointers from a circle lie on it, and reach each of its messages.
        circle = left.select(F.col("up").alias("id")).distinct().join(left, "id").filter(
            "low = id").select("id", F.lit(True).alias("first"))
        pointers = seen.join(left.select("id"), "id", "left_semi").join(circle, "id", "left").select(
            "id", F.when(F.col("first").isNull(), F.col("parent")).alias("parent"))
        part += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _follow(pointers: DataFrame, folder: str) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Messages with their roots; those that lead into circles, if any; the pointers."""
    pointers = materialize(pointers, f"{folder}/pointers")
    # up: where a message points; low: the lowest message on the way there.
    ways = pointers.select("id", F.coalesce("parent", "id").alias("up"),
                           F.col("parent").isNotNull().cast("int").alias("depth"),
                           F.col("id").alias("low"), F.col("parent").isNull().alias("ended"))
    steps, last = 1, False
    while True:
        ways = materialize(ways, f"{folder}/steps{steps}")
        open_ = ways.filter("NOT ended")
        n = open_.count()
        if not n or last:
            ended = ways.filter("ended").select("id", F.col("up").alias("root"), "depth")
            return ended, (open_ if n else None), pointers
        last = steps >= n  # a chain still open has at most n messages beyond these steps
        beyond = ways.select(F.col("id").alias("up"), F.col("up").alias("up2"), F.col("depth").alias("d2"),
                             F.col("low").alias("low2"), F.col("ended").alias("ended2"))
        ways = ways.filter("ended").unionByName(open_.join(beyond, "up").select(
            "id", F.col("up2").alias("up"), (F.col("depth") + F.col("d2")).alias("depth"),
            F.least("low", "low2").alias("low"), F.col("ended2").alias("ended")))
        steps *= 2


def message_threads(lms: Catalog, folder: str) -> DataFrame:
    """One row per thread: size, depth, participants, first answer by somebody else than
    the root's senders, and latest message.  Drafts are left out."""
    messages = lms.mail_message.filter("draft = 0")
    members = materialize(thread_roots(messages.select("id", "reference"), folder).join(
        messages.select("id", "time"), "id"), f"{folder}/members")
    threads = members.groupBy("root").agg(
        F.count(F.lit(1)).alias("mensajes"), F.max("depth").alias("profundidad"),
        F.max("time").alias("ultimo_mensaje"))
    sent = F.col("role") == SENDER
    people = (lms.mail_recipient.select(F.col("messageid").alias("id"), "userid", "role")
              .join(members, "id").groupBy("root", "userid")
              .agg(F.min(F.when(sent, F.col("time"))).alias("first_sent"),
                   F.max(sent & (F.col("id") == F.col("root"))).alias("began"))
              .groupBy("root").agg(F.count(F.lit(1)).alias("participantes"),
                                   F.min(F.when(~F.col("began"), F.col("first_sent")))
                                   .alias("primera_respuesta")))
    roots = messages.select(F.col("id").alias("root"), "courseid", F.col("subject").alias("asunto"))
    return threads.join(roots, "root").join(people, "root", "left").select(
        F.col("root").alias("rootid"), "courseid", "asunto", "mensajes", "profundidad",
        F.coalesce("participantes", F.lit(0)).alias("participantes"), "primera_respuesta",
        "ultimo_mensaje")


def message_threads_run(spark: SparkSession, root: str) -> DataFrame:
    """All threads of a snapshot."""
    return message_threads(Catalog(spark, root), fresh_dir(spark, "message_threads"))
