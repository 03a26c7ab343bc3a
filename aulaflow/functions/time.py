"""Epoch seconds, local days and reporting periods.

The platform stores times as epoch seconds (0 = unset).  A report "day" is a
local day in the institution's time zone, whatever the session zone is, so
every conversion names the zone explicitly.  Period filters are turned into
epoch bounds computed once on the driver: the filter then stays on the raw
column and reaches the parquet scan as a pushed predicate.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulaflow import config


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Period:
    """Inclusive range of local dates [start, end] in one time zone."""

    start: dt.date
    end: dt.date
    tz: str = config.TIME_ZONE

    @property
    def lo(self) -> int:
        """Epoch second of the first local midnight of the period."""
        return local_midnight_epoch(self.start, self.tz)

    @property
    def hi(self) -> int:
        """Epoch second of the local midnight after the last day (exclusive)."""
        return local_midnight_epoch(self.end + dt.timedelta(days=1), self.tz)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, epoch: Column | str, keep_null: bool = False) -> Column:
        """Half-open epoch range test; stays pushable to the scan.  With
        ``keep_null``, rows without a time pass as well."""
        c = _col(epoch)
        inside = (c >= F.lit(self.lo)) & (c < F.lit(self.hi))
        return inside | c.isNull() if keep_null else inside

    def log_rows(self, log, epoch: str = "timecreated"):
        """``log`` narrowed to the period.  A loaded log (partitioned by
        ``local_day``) is also pruned to the period's day folders."""
        out = log.filter(self.contains(epoch))
        if "local_day" in log.columns:
            out = out.filter(F.col("local_day").between(F.lit(self.start), F.lit(self.end)))
        return out


def period(start: str | dt.date, end: str | dt.date, tz: str = config.TIME_ZONE) -> Period:
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if e < s:
        raise ValueError(f"period ends before it starts: {s} .. {e}")
    return Period(s, e, tz)


def term_period() -> Period:
    """The whole term as configured."""
    return Period(config.TERM_START, config.TERM_END, config.TIME_ZONE)


def local_midnight_epoch(day: dt.date, tz: str = config.TIME_ZONE) -> int:
    """Epoch second of 00:00 local time on ``day``."""
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp())


def local_wallclock_epoch(ts: dt.datetime, tz: str = config.TIME_ZONE) -> int:
    """Epoch second of a zone-less wall-clock time read in ``tz``."""
    return int(ts.replace(tzinfo=ZoneInfo(tz)).timestamp())


# Zone offsets are resolved on the driver, once per zone, into a short
# piecewise-constant expression; zones that change offset more often than
# this fall back to Spark's per-row zone rules.
_MAX_TRANSITIONS = 16
_SCAN_FROM, _SCAN_TO = dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1)


@functools.lru_cache(maxsize=None)
def zone_transitions(tz: str) -> tuple[int, tuple[tuple[int, int], ...]] | None:
    """(offset before the first change, ((epoch of change, new offset), ...))
    in seconds between 1900 and 2100, or None when the zone changes offset
    more than ``_MAX_TRANSITIONS`` times (daylight saving time)."""
    z = ZoneInfo(tz)
    utc = dt.timezone.utc

    def off(epoch: int) -> int:
        return int(dt.datetime.fromtimestamp(epoch, z).utcoffset().total_seconds())

    start = int(_SCAN_FROM.replace(tzinfo=utc).timestamp())
    end = int(_SCAN_TO.replace(tzinfo=utc).timestamp())
    first = off(start)
    changes = []
    prev, e = first, start
    while e < end:
        nxt = e + 86400
        cur = off(nxt)
        if cur != prev:
            lo, hi = e, nxt  # offset changes in (lo, hi]
            while hi - lo > 1:
                mid = (lo + hi) // 2
                if off(mid) == prev:
                    lo = mid
                else:
                    hi = mid
            changes.append((hi, cur))
            if len(changes) > _MAX_TRANSITIONS:
                return None
            prev = cur
        e = nxt
    return first, tuple(changes)


def utc_offset(epoch: Column | str, tz: str = config.TIME_ZONE) -> Column | None:
    """Seconds to add to ``epoch`` for local wall-clock time, as a column;
    None for zones with daylight saving time."""
    t = zone_transitions(tz)
    if t is None:
        return None
    first, changes = t
    c = _col(epoch)
    if not changes:
        return F.lit(first)
    expr = F.when(c < F.lit(changes[0][0]), F.lit(first))
    for (at, _), (_, after) in zip(changes[1:], changes[:-1]):
        expr = expr.when(c < F.lit(at), F.lit(after))
    return expr.otherwise(F.lit(changes[-1][1]))


def epoch_to_local(epoch: Column | str, tz: str = config.TIME_ZONE) -> Column:
    """Epoch seconds to the local wall-clock time, as TIMESTAMP_NTZ.

    Pure arithmetic on the epoch (plus the zone's offset), so the session
    time zone never leaks in and the expression stays in generated code.
    """
    c = _col(epoch)
    off = utc_offset(c, tz)
    if off is None:
        utc = F.timestamp_add("SECOND", c, _epoch_ntz())
        return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.timestamp_add("SECOND", c + off, _epoch_ntz())


def epoch_to_local_date(epoch: Column | str, tz: str = config.TIME_ZONE) -> Column:
    """Epoch seconds to the local calendar date."""
    c = _col(epoch)
    off = utc_offset(c, tz)
    if off is None:
        return F.to_date(epoch_to_local(c, tz))
    return F.date_from_unix_date(F.floor((c + off) / 86400).cast("int"))


def local_to_epoch(ts: Column | str, tz: str = config.TIME_ZONE) -> Column:
    """Zone-less wall-clock TIMESTAMP_NTZ read in ``tz`` to epoch seconds."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.timestamp_diff("SECOND", _epoch_ntz(), utc)


def format_local(epoch: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss",
                 tz: str = config.TIME_ZONE) -> Column:
    """Format an epoch as local time text; NULL stays NULL."""
    return F.date_format(epoch_to_local(epoch, tz), pattern)


def unset_date(epoch: Column | str, fallback: Column) -> Column:
    """Epoch 0 (or NULL) means unset: take ``fallback`` instead."""
    c = _col(epoch)
    return F.when(c > 0, c).otherwise(fallback)


def weekly_period(as_of: str | dt.date, tz: str = config.TIME_ZONE, after: bool = False) -> Period:
    """Tuesday to the Monday strictly before ``as_of``, or strictly ``after`` it.

    A Thursday 2025-05-15 gives 2025-05-06 .. 2025-05-12; a Monday gives the
    week that ended the Monday before.
    """
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    back = d.weekday() or 7  # days back to the Monday strictly before
    end = d + dt.timedelta(days=7 - d.weekday() if after else -back)
    return Period(end - dt.timedelta(days=6), end, tz)


def cumulative_period(start: str | dt.date, as_of: str | dt.date,
                      tz: str = config.TIME_ZONE, until: str = "before") -> Period:
    """A fixed start up to the Monday strictly ``before`` or ``after``
    ``as_of``, or up to ``as_of`` itself (``now``)."""
    if until not in ("before", "after", "now"):
        raise ValueError(f"unknown end of the period: {until}")
    end = as_of if until == "now" else weekly_period(as_of, tz, until == "after").end
    return period(start, end, tz)


def academic_week(epoch: Column | str, term_start: dt.date, weeks: int = config.TERM_WEEKS,
                  default: str = config.NOT_SUBMITTED, tz: str = config.TIME_ZONE,
                  legacy: bool = False) -> Column:
    """Label of the academic week holding ``epoch``.

    Weeks are consecutive local 7-day ranges from ``term_start`` 00:00:
    'SEMANA 1' .. 'SEMANA <weeks>', then 'SEMANA EXTRA'.  Unset times and
    times outside every week take ``default``.  ``legacy`` reproduces the
    legacy calendar, whose extra week starts one day minus a second
    late (at 23:59:59 of the day after week <weeks> ended), leaving that
    day unlabelled.
    """
    c = _col(epoch)
    days = F.datediff(epoch_to_local_date(c, tz), F.lit(term_start))
    n = F.floor(days / 7).cast("int") + 1
    regular = (n >= 1) & (n <= weeks)
    if legacy:
        start = local_midnight_epoch(term_start + dt.timedelta(days=7 * weeks), tz) + 86399
        extra = (c >= F.lit(start)) & (c <= F.lit(start + 7 * 86400 - 1))
    else:
        extra = n == weeks + 1
    label = (F.when(regular, F.concat(F.lit("SEMANA "), n.cast("string")))
             .when(extra, F.lit(config.EXTRA_WEEK_LABEL)))
    return F.coalesce(F.when(c > 0, label), F.lit(default))


def day_spine(p: Period) -> Column:
    """Array of every date of the period, both ends included (explode it)."""
    return F.sequence(F.lit(p.start), F.lit(p.end), F.expr("INTERVAL 1 DAY"))
