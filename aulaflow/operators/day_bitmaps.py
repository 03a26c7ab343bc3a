"""Active days of each user and course as bits.

A row holds 64 days of one user in one course, one bit per day.  Setting a bit twice
changes nothing, so log rows may come in any order, in several loads and more than once.
Each span of 64 days is a table of its own in the store: a load rewrites only the spans it
touches, and every period is answered from the bits, without the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.time import Period
from aulaflow.operators.views import view_events
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog

_BITS = 64
_EPOCH = dt.date(1970, 1, 1)
_WEEK = dt.timedelta(days=7)


def day_bitmaps(log: DataFrame) -> DataFrame:
    """(userid, courseid, span, days): the days with a view of the course or of an
    activity in it."""
    day = F.unix_date("day")
    # The same user's copies and further views of a day fold before the shuffle.
    return (view_events(log, None).groupBy("userid", "courseid",
                                           F.floor(day / _BITS).cast("int").alias("span"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                          F.pmod(day, F.lit(_BITS)))).alias("days")))


def load_days(log: DataFrame, store: StateStore) -> None:
    """Add the active days of ``log`` to the store, as one version."""
    new = store.stage("loaded_days", day_bitmaps(log))
    tables = {}
    for span in [r[0] for r in new.select("span").distinct().collect()]:  # one per 64 days
        rows, stored = new.filter(F.col("span") == span), store.read(f"days_{span}")
        tables[f"days_{span}"] = rows if stored is None else (
            stored.unionByName(rows).groupBy("userid", "courseid", "span")
            .agg(F.bit_or("days").alias("days")))
    store.commit((store.version() or 0) + 1, tables)


def _spans(p: Period) -> range:
    return range((p.start - _EPOCH).days // _BITS, (p.end - _EPOCH).days // _BITS + 1)


def _within(p: Period, span: int) -> Column | None:
    """The span's bits that lie in the period."""
    first = max((p.start - _EPOCH).days - span * _BITS, 0)
    last = min((p.end - _EPOCH).days - span * _BITS, _BITS - 1)
    if first > last:
        return None
    mask = (1 << last + 1) - (1 << first)
    return F.col(f"s{span}").bitwiseAND(F.lit(mask - (1 << _BITS) if mask >> _BITS - 1 else mask))


def _count(p: Period) -> Column:
    parts = [F.bit_count(b) for b in (_within(p, s) for s in _spans(p)) if b is not None]
    return sum(parts[1:], parts[0]).cast("bigint")


def _latest(p: Period) -> Column:
    """The latest day of the period whose bit is set, or NULL."""
    days = []
    for span in reversed(_spans(p)):
        bits = _within(p, span)
        if bits is not None:
            days.append(F.when(bits != 0, F.date_from_unix_date(
                F.lit(span * _BITS - 1) + F.length(F.bin(bits)))))
    return F.coalesce(*days)


def access_periods(store: StateStore, start: dt.date = config.TERM_WEEK1,
                   last: dt.date = config.TERM_END + dt.timedelta(days=1)) -> DataFrame:
    """For every Monday from a week after ``start`` to ``last``, each user's active days
    per course in the week that ends then and since ``start``, and the latest of them."""
    whole = Period(start, last)
    stored = [t for t in (store.read(f"days_{s}") for s in _spans(whole)) if t is not None]
    if not stored:
        return store.spark.createDataFrame(
            [], "userid bigint, courseid bigint, period_end date, semana bigint, acumulado bigint, "
                "ultimo_dia date")
    rows = stored[0]
    for more in stored[1:]:
        rows = rows.unionByName(more)
    rows = rows.groupBy("userid", "courseid").agg(*[
        F.coalesce(F.max(F.when(F.col("span") == s, F.col("days"))), F.lit(0)).alias(f"s{s}")
        for s in _spans(whole)])
    ends = [start + _WEEK * i for i in range(1, (last - start).days // 7 + 1)]
    periods = F.array(*[F.struct(
        F.lit(end).alias("period_end"),
        _count(Period(end - dt.timedelta(days=6), end)).alias("semana"),
        _count(Period(start, end)).alias("acumulado"),
        _latest(Period(start, end)).alias("ultimo_dia")) for end in ends])
    return rows.select("userid", "courseid", F.inline(periods)).filter("acumulado > 0")


def access_bitmaps_run(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole log into a fresh store and answer the term's periods from it."""
    store = StateStore(spark, fresh_dir(spark, "access_bitmaps"))
    load_days(Catalog(spark, root).event_log, store)
    return access_periods(store)
