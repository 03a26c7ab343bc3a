"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from aulaflow.functions import text, time


def _one(spark, col, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def _title_case_model(s):
    """Character-by-character statement of the rule, as a brute force."""
    if s is None:
        return None
    s = " ".join(s.split())
    out, prev_word = [], False
    for ch in s:
        is_word = ch.isalpha() or ch.isdigit()
        if ch.isalpha():
            out.append(ch.upper() if not prev_word else ch.lower())
        else:
            out.append(ch)
        prev_word = is_word
    return "".join(out)


def test_title_case_matches_character_rule(spark):
    # Made-up names for the test, odd spacing and case included.
    names = ["MARÍA-JOSÉ  PEÑA", "  ana   de la CRUZ ", "o'BRIEN", "ÑANDÚ", "jean-luc2x",
             "", None, "ÁLVARO\tGÓMEZ", "x.y.z", "ÉLODIE d'ARC-ÉTIENNE"]
    got = _one(spark, text.title_case(F.col("s")), "s string", names)
    want = [_title_case_model(unicodedata.normalize("NFC", n)) if n is not None else None
            for n in names]
    assert got == want
    assert got[0] == "María-José Peña"


def test_title_case_is_idempotent(spark):
    # Made-up names for the test.
    names = ["MARÍA-JOSÉ  PEÑA", "luis fernando", "ÉLODIE d'ARC"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    once = df.select(text.title_case("s").alias("s"))
    twice = once.select(text.title_case("s").alias("s"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


def test_labelled_value(spark):
    # Made-up glossary descriptions for the test.
    intros = ["<p>Fecha de apertura: <b> 3 de marzo </b></p><p>Fecha de cierre:</p>",
              "<p>Sin fechas</p>", None,
              "<p>Fecha de apertura:</p>\n<p>\n  10 de abril\n</p>",
              "fecha de apertura: minúsculas"]
    got = _one(spark, text.labelled_value(F.col("s"), "Fecha de apertura:"), "s string", intros)
    assert got == ["3 de marzo", "<p>Sin fechas</p>", None, "10 de abril",
                   "fecha de apertura: minúsculas"]
    closing = _one(spark, text.labelled_value(F.col("s"), "Fecha de cierre:"), "s string",
                   intros[:1])
    assert closing == [""]


def test_fill_blank(spark):
    assert _one(spark, text.fill_blank("s"), "s string", [None, "", " ", "x"]) == \
        ["0", "0", " ", "x"]


def test_full_name_reads_null_as_empty(spark):
    df = spark.createDataFrame([("Ana", None), (None, "Paz"), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(text.full_name("a", "b")).collect()] == \
        ["Ana ", " Paz", " "]


def test_local_date_boundaries(spark):
    # Bogota is UTC-5: 04:59:59 UTC is still the previous local day.
    z = dt.timezone.utc
    e1 = int(dt.datetime(2025, 5, 12, 4, 59, 59, tzinfo=z).timestamp())
    e2 = int(dt.datetime(2025, 5, 12, 5, 0, 0, tzinfo=z).timestamp())
    got = _one(spark, time.epoch_to_local_date("e"), "e bigint", [e1, e2, 0, None])
    assert got == [dt.date(2025, 5, 11), dt.date(2025, 5, 12), dt.date(1969, 12, 31), None]


def test_local_date_ignores_session_zone(spark):
    e = int(dt.datetime(2025, 5, 12, 4, 0, tzinfo=dt.timezone.utc).timestamp())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = _one(spark, time.epoch_to_local_date("e"), "e bigint", [e])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2025, 5, 11)]


def test_period_bounds():
    p = time.period("2025-05-06", "2025-05-12")
    assert p.days == 7
    assert p.lo == int(dt.datetime(2025, 5, 6, 5, tzinfo=dt.timezone.utc).timestamp())
    assert p.hi == int(dt.datetime(2025, 5, 13, 5, tzinfo=dt.timezone.utc).timestamp())


def test_weekly_period():
    p = time.weekly_period("2025-05-15")
    assert (p.start, p.end) == (dt.date(2025, 5, 6), dt.date(2025, 5, 12))
    p = time.weekly_period("2025-05-12")  # a Monday: the week before
    assert (p.start, p.end) == (dt.date(2025, 4, 29), dt.date(2025, 5, 5))
    p = time.weekly_period("2025-05-13")  # a Tuesday
    assert (p.start, p.end) == (dt.date(2025, 5, 6), dt.date(2025, 5, 12))


def test_academic_week_labels(spark):
    z = dt.timezone(dt.timedelta(hours=-5))

    def at(*a):
        return int(dt.datetime(*a, tzinfo=z).timestamp())

    times = [at(2025, 2, 3, 0, 0), at(2025, 2, 9, 23, 59, 59), at(2025, 2, 10),
             at(2025, 5, 25, 23, 59), at(2025, 5, 26, 12), at(2025, 6, 2), at(2025, 2, 2, 23),
             0, None]
    got = _one(spark, time.academic_week(F.col("e"), dt.date(2025, 2, 3)), "e bigint", times)
    assert got == ["SEMANA 1", "SEMANA 1", "SEMANA 2", "SEMANA 16", "SEMANA EXTRA",
                   "NO PRESENTADO", "NO PRESENTADO", "NO PRESENTADO", "NO PRESENTADO"]


def test_grade_rounding_threshold(spark):
    """3.995 rounds half up to 4.00 and passes; 3.994 fails."""
    df = spark.createDataFrame([("3.995",), ("3.994",)], "g string").select(
        F.col("g").cast("decimal(10,5)").alias("g"))
    r = df.select(F.round("g", 2).cast("decimal(10,2)").alias("r")).collect()
    assert [str(x[0]) for x in r] == ["4.00", "3.99"]


def test_local_time_matches_zone_rules(spark):
    """Arithmetic offsets (Bogota, with its 1992-93 daylight saving) and the
    per-row fallback (a zone with daylight saving time) agree with zoneinfo."""
    from zoneinfo import ZoneInfo
    epochs = [0, 704869199, 704869200, 720000000, 729057599, 729057600, 1747000000,
              1711846799, 1711846800, 1729990800]
    for tz in ("America/Bogota", "Europe/Madrid"):
        got = _one(spark, time.epoch_to_local(F.col("e"), tz), "e bigint", epochs)
        want = [dt.datetime.fromtimestamp(e, ZoneInfo(tz)).replace(tzinfo=None) for e in epochs]
        assert got == want, tz
        days = _one(spark, time.epoch_to_local_date(F.col("e"), tz), "e bigint", epochs)
        assert days == [w.date() for w in want], tz


def test_legacy_calendar_leaves_a_day_unlabelled(spark):
    z = dt.timezone(dt.timedelta(hours=-5))

    def at(*a):
        return int(dt.datetime(*a, tzinfo=z).timestamp())

    times = [at(2025, 5, 25, 23, 59, 59), at(2025, 5, 26, 12), at(2025, 5, 26, 23, 59, 59),
             at(2025, 6, 2, 23, 59, 58), at(2025, 6, 2, 23, 59, 59)]
    fixed = _one(spark, time.academic_week(F.col("e"), dt.date(2025, 2, 3)), "e bigint", times)
    legacy = _one(spark, time.academic_week(F.col("e"), dt.date(2025, 2, 3), legacy=True),
                  "e bigint", times)
    assert fixed == ["SEMANA 16", "SEMANA EXTRA", "SEMANA EXTRA", "NO PRESENTADO",
                     "NO PRESENTADO"]
    assert legacy == ["SEMANA 16", "NO PRESENTADO", "SEMANA EXTRA", "SEMANA EXTRA",
                      "NO PRESENTADO"]


def test_periods_that_end_after_the_run_date_or_on_it():
    from aulaflow.functions.time import cumulative_period, weekly_period
    for day, monday in (("2025-05-15", "2025-05-19"), ("2025-05-12", "2025-05-19"), ("2025-05-18", "2025-05-19")):
        p = weekly_period(day, after=True)
        assert (str(p.end), p.days) == (monday, 7)
        assert str(cumulative_period("2025-02-03", day, until="after").end) == monday
        assert str(cumulative_period("2025-02-03", day, until="now").end) == day


def test_period_keeps_rows_without_a_time_on_request(spark):
    from aulaflow.functions.time import period
    p = period("2025-05-06", "2025-05-12")
    rows = spark.createDataFrame([(p.lo,), (p.hi,), (None,)], "t bigint")
    assert rows.filter(p.contains("t")).count() == 1
    assert rows.filter(p.contains("t", keep_null=True)).count() == 2
