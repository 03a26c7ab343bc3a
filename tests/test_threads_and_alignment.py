"""Mail threads with circles, alignments against all alignments, and mergeable active days."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from aulaflow.operators.day_bitmaps import access_periods, load_days
from aulaflow.operators.threads import thread_roots
from aulaflow.plans.alignment import ALONE, RENAMED, align, aligned_activities
from aulaflow.plans.calendar_report import Named, calendar_report
from aulaflow.runtime import fresh_dir
from aulaflow.sinks.state import StateStore
from aulaflow.sources.catalog import Catalog
from pyspark.sql import functions as F


def _root(parent: dict, node: int) -> tuple[int, int]:
    way = [node]
    while parent.get(way[-1]) in parent:
        after = parent[way[-1]]
        if after in way:  # a circle: its lowest message answers none
            lowest = min(way[way.index(after):])
            if lowest in way:
                return lowest, way.index(lowest)
        way.append(after)
    return way[-1], len(way) - 1


def test_threads_end_at_their_roots(spark):
    rng = random.Random(1)
    parent = {i: rng.choice([None, 9999, *range(max(0, i - 30), i)]) for i in range(300)}
    parent |= {i: i - 1 for i in range(1001, 1100)} | {1000: None}  # one deep chain
    parent |= {2000: 2000, 2001: 2003, 2002: 2001, 2003: 2002, 2004: 2002, 2005: 2004}
    parent |= {i: 3000 + (i - 2999) % 40 for i in range(3000, 3040)} | {3050: 3017}
    messages = spark.createDataFrame(list(parent.items()), "id bigint, reference bigint")
    found = {r.id: (r.root, r.depth) for r in thread_roots(messages, fresh_dir(spark, "test")).collect()}
    assert found == {i: _root(parent, i) for i in parent}


def _alignments(n: int, m: int):
    for k in range(min(n, m) + 1):
        for own in itertools.combinations(range(n), k):
            for slots in itertools.combinations(range(m), k):
                pairs = dict(zip(own, slots))
                yield [pairs.get(i) for i in range(n)]


def test_alignment_is_the_best_of_all():
    rng = random.Random(4)
    for _ in range(300):
        own, template = (rng.choices("abc", k=rng.randrange(5)) for _ in range(2))

        def order(partners: list) -> tuple:
            pairs = [(i, k) for i, k in enumerate(partners) if k is not None]
            cost = sum(RENAMED * (own[i] != template[k]) for i, k in pairs)
            return cost + ALONE * (len(own) + len(template) - 2 * len(pairs)), [
                len(template) if k is None else k for k in partners]
        assert align(own, template) == min(_alignments(len(own), len(template)), key=order)


def test_every_activity_is_aligned_once(spark, root):
    rows = aligned_activities(Catalog(spark, root)).collect()
    own = [r.cmid for r in rows if r.cmid is not None]
    assert len(own) == len(set(own))
    assert {r.estado for r in rows if r.cmid is None} <= {"falta"}
    assert len({(r.courseid, r.template_cmid) for r in rows if r.template_cmid}) == sum(
        r.template_cmid is not None for r in rows)


def test_loads_in_any_order_give_the_same_days(spark, root):
    log = Catalog(spark, root).event_log.filter("crc32(string(userid)) % 4 = 0")
    once = StateStore(spark, fresh_dir(spark, "test_bitmaps"))
    load_days(log, once)
    often = StateStore(spark, fresh_dir(spark, "test_bitmaps"))
    for part in ("id % 3 = 1", "id % 3 != 1", "id % 5 = 0"):
        load_days(log.filter(part), often)
    expected = sorted(map(tuple, access_periods(once).collect()))
    assert expected and sorted(map(tuple, access_periods(often).collect())) == expected


def test_calendar_with_gaps_overlaps_and_touching_periods(spark, root):
    day, lms = dt.date(2025, 2, 3), Catalog(spark, root)
    spans = [("a", 0, 9), ("b", 5, 12), ("c", 13, 13), ("d", 20, 30), ("e", 22, 25), ("f", 0, 30)]
    calendar = [Named(n, day + dt.timedelta(days=a), day + dt.timedelta(days=b)) for n, a, b in spans]
    log = lms.event_log.filter("action = 'viewed' AND target IN ('course', 'course_module') AND courseid != 0")
    local = F.to_date(F.timestamp_add("SECOND", F.col("timecreated") - 5 * 3600,
                                      F.lit("1970-01-01").cast("timestamp_ntz")))
    views = {(r.id, r.userid, r.courseid, r.day) for r in log.select(
        "id", "userid", "courseid", local.alias("day")).collect()}
    for r in calendar_report(lms, calendar).collect():
        inside = [v for v in views if v[2] == r.courseid and r.desde <= v[3] <= r.hasta]
        assert (r.vistas, r.usuarios) == (len(inside), len({v[1] for v in inside}))
