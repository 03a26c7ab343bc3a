"""End-to-end jobs: the weekly bundle, the log load, and skewed input."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from aulaflow.functions.time import period
from aulaflow.operators.views import active_days, daily_views
from aulaflow.plans.weekly import weekly_access_run
from aulaflow.runtime import fresh_dir
from aulaflow.sources.event_log import load_event_log
from aulaflow.sources.schemas import SCHEMAS


def test_weekly_bundle_skips_empty_audiences(spark, root):
    out = fresh_dir(spark, "test_weekly")
    # Course 101 has students but no withdrawn members in this snapshot's roles.
    res = weekly_access_run(spark, root, out, courses=[101])
    counts = {(r.report, r.audience): r.rows_written for r in res.collect()}
    assert counts[("detalle", "general")] == 7 * counts[("resumen", "general")]
    folder = [d for d in os.listdir(out) if d.startswith("acceso_detalle_")][0]
    written = {d.split("=", 1)[1] for d in os.listdir(os.path.join(out, folder))
               if d.startswith("audience=")}
    assert written == {a for (rep, a), n in counts.items() if rep == "detalle" and n > 0}
    assert any(n == 0 for n in counts.values()) or len(written) == 4


def test_log_load_is_repeatable(spark, root):
    out = fresh_dir(spark, "test_load")
    first = load_event_log(spark, root, out)
    rows_1 = sorted(tuple(r) for r in first.collect())
    second = load_event_log(spark, root, out)
    assert sorted(tuple(r) for r in second.collect()) == rows_1
    assert second.count() == second.select("id").distinct().count()
    assert os.path.isdir(os.path.join(out, "quarantine"))


def test_hot_keys_count_exactly(spark):
    """A third of the log on one (user, course, day), plus reloaded copies,
    still counts exactly."""
    z = dt.timezone(dt.timedelta(hours=-5))
    base = int(dt.datetime(2025, 5, 6, 10, tzinfo=z).timestamp())
    rows, n = [], 0
    # Made-up log rows for the test.
    for i in range(3000):
        hot = i % 3 == 0
        user, course = (7, 101) if hot else (100 + i % 50, 200 + i % 7)
        t = base + (0 if hot else (i % 6) * 86400 + i)
        rows.append((i + 1, "viewed", "course" if i % 2 else "course_module", user, course, t))
    rows += rows[:40]  # reloaded copies
    cols = ["id", "action", "target", "userid", "courseid", "timecreated"]
    log = spark.createDataFrame(rows, cols)
    for c in SCHEMAS["event_log"].fields:
        if c.name not in cols:
            log = log.withColumn(c.name, F.lit(None).cast(c.dataType))
    p = period("2025-05-06", "2025-05-12")
    got = {(r.userid, r.courseid): (r.active_days, r.views)
           for r in active_days(log, p).collect()}
    days, ids = defaultdict(set), defaultdict(set)
    for i, _, _, u, c, t in rows:
        d = dt.datetime.fromtimestamp(t, z).date()
        days[(u, c)].add(d)
        ids[(u, c)].add(i)
    assert got == {k: (len(days[k]), len(ids[k])) for k in days}
    assert got[(7, 101)] == (1, 1000)
    assert daily_views(log, p).filter("userid = 7").first()["views"] == 1000
