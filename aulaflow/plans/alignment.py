"""A course's activities matched to its family's template in order.

An activity that was added, dropped or renamed leaves the others with their template
counterparts.  Pairs never cross.  A pair of different names costs ``RENAMED``, an activity
without partner, on either side, ``ALONE``; the cheapest alignment holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.operators.activities import activity_catalog, course_families
from aulaflow.sources.catalog import Catalog

RENAMED, ALONE = 3, 2


def align(own: list[str], template: list[str]) -> list[int | None]:
    """For each own name the place of its partner in ``template``, or None.  Of equally
    cheap alignments, the one whose first partner comes earliest, then the second and so
    on; no partner counts as the latest."""
    n, m = len(own), len(template)
    rest = [[ALONE * (m - j) for j in range(m + 1)]]  # cost from (i, j) on, from the last i back
    for name in reversed(own):
        below, row = rest[-1], [0] * m + [rest[-1][m] + ALONE]
        for j in range(m - 1, -1, -1):
            pair = below[j + 1] + (0 if name == template[j] else RENAMED)
            row[j] = min(pair, below[j] + ALONE, row[j + 1] + ALONE)
        rest.append(row)
    rest.reverse()

    partners, j = [], 0
    for i, name in enumerate(own):
        partner = next((k for k in range(j, m) if rest[i][j] == ALONE * (k - j) + rest[i + 1][k + 1]
                        + (0 if name == template[k] else RENAMED)), None)
        partners.append(partner)
        j = j if partner is None else partner + 1
    return partners


def _aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            own, template = r["own"], r["template"]
            partners = align([a["name"] for a in own], [a["name"] for a in template])
            for a, k in zip(own, partners):
                state = "nueva" if k is None else (
                    "igual" if a["name"] == template[k]["name"] else "renombrada")
                rows.append((r["courseid"], r["module"], None if k is None else k + 1,
                             None if k is None else template[k]["cmid"], a["cmid"], state))
            rows += [(r["courseid"], r["module"], k + 1, t["cmid"], None, "falta")
                     for k, t in enumerate(template) if k not in set(partners)]
        types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        columns = list(zip(*rows)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["courseid", "module", "slot_number", "template_cmid", "cmid", "estado"])


def aligned_activities(lms: Catalog) -> DataFrame:
    """One row per activity of each course, and per template activity it lacks."""
    catalog = activity_catalog(lms).select("courseid", "module", F.struct("cmid", "name").alias("a"))
    of_template = catalog.select(F.col("courseid").alias("template"), "module", F.col("a").alias("t"))
    families = course_families(lms).select("courseid", "template")
    both = families.join(of_template, "template").select("courseid", "module", "t").unionByName(
        catalog.join(families, "courseid", "left_semi"), allowMissingColumns=True)
    # Lists of one course's activities of one type.
    lists = both.groupBy("courseid", "module").agg(
        F.array_sort(F.collect_list("a")).alias("own"), F.array_sort(F.collect_list("t")).alias("template"))
    return lists.mapInArrow(_aligned, "courseid bigint, module string, slot_number int, "
                                      "template_cmid bigint, cmid bigint, estado string")


def aligned_activities_run(spark: SparkSession, root: str) -> DataFrame:
    """Every course against its family's template."""
    return aligned_activities(Catalog(spark, root))
