"""Reads of the registrar's roster and change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow import config
from aulaflow.functions.text import strip, title_case
from aulaflow.sources.catalog import Catalog


def term_filter(prefix: str, level: str, excluded_id: str | None = None):
    """periodoacademico starts with the term prefix and contains the level,
    ignoring case; with ``excluded_id``, also idperiodoacademico is known and
    another one."""
    pa = F.col("periodoacademico")
    term = pa.startswith(prefix) & F.lower(pa).contains(level.lower())
    return term if excluded_id is None else term & (F.col("idperiodoacademico") != excluded_id)


def scan_registrar(lms: Catalog, prefix: str = config.TERM_PREFIX,
                   level: str = config.TERM_LEVEL, programme: str | None = None,
                   semester: str | None = None) -> DataFrame:
    """Roster rows of one term and level, optionally of one programme code
    and placement semester; NULLs and repeated rows kept.  The prefix test
    is pushed into the scan as a string predicate."""
    r = lms.registrar_roster.filter(term_filter(prefix, level))
    if programme is not None:
        r = r.filter(F.col("codigoprograma") == programme)
    if semester is not None:
        r = r.filter(F.trim("semestredeubicacion") == semester)
    return r


def roster_count(lms: Catalog, prefix: str = config.TERM_PREFIX,
                 level: str = config.TERM_LEVEL) -> DataFrame:
    """Eligible roster rows, and distinct (document, group) pairs among them."""
    r = scan_registrar(lms, prefix, level)
    pairs = r.select(strip("numerodocumento").alias("d"), strip("idgrupo").alias("g"))
    return pairs.agg(F.count(F.lit(1)).alias("eligible"),
                     F.count_distinct("d", "g").alias("distinct_pairs"))


def title_case_names(lms: Catalog) -> DataFrame:
    """Each distinct raw (nombres, apellidos) pair and its title case."""
    raw = lms.registrar_roster.select(F.col("nombres").alias("nombres_raw"),
                                      F.col("apellidos").alias("apellidos_raw")).distinct()
    return raw.select("nombres_raw", "apellidos_raw",
                      title_case("nombres_raw").alias("nombres"),
                      title_case("apellidos_raw").alias("apellidos"))


def read_since(lms: Catalog, now: dt.datetime, cursor: dt.datetime | None = None,
               programme: str | None = None, types: tuple[str, ...] | None = None
               ) -> DataFrame:
    """Change-feed rows with cursor <= fechacreacion <= now, repeats kept,
    optionally of one programme code and of some change types only.

    The first run (no cursor) starts at 00:00 of the day before ``now``.
    Both bounds are constants, so the range reaches the scan.
    """
    if cursor is None:
        cursor = dt.datetime.combine(now.date() - dt.timedelta(days=1), dt.time())
    f = F.col("fechacreacion")
    rows = lms.registrar_change.filter((f >= F.lit(cursor).cast("timestamp_ntz"))
                                       & (f <= F.lit(now).cast("timestamp_ntz")))
    if programme is not None:
        rows = rows.filter(F.col("codigoprograma") == programme)
    if types is not None:
        rows = rows.filter(F.col("valortipo").isin(list(types)))
    return rows


def scan_registrar_run(spark: SparkSession, root: str) -> DataFrame:
    """Roster of the default term and level, as stored."""
    return scan_registrar(Catalog(spark, root)).select(
        "numerodocumento", "nombres", "apellidos", "email", "idgrupo", "periodoacademico",
        "fechanacimiento")


def roster_count_run(spark: SparkSession, root: str) -> DataFrame:
    """Eligible roster rows of the default term and level."""
    return roster_count(Catalog(spark, root))


def title_case_names_run(spark: SparkSession, root: str) -> DataFrame:
    """Title-cased names of the whole roster."""
    return title_case_names(Catalog(spark, root))
