"""Hard negatives against a comparison of all rows; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
from aulaflow.llm.hard_negatives import Requests, _Results, hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    use = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and len(vector) == 8 and all(
                x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            use[vec_id] = min(use.get(vec_id, row), row)
    out = []
    for anchor, (label, vector) in use.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab)
                        for i, (lab, v) in use.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            band = [(n, i) for n, i, lab in scored if lab != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(band[:10], 1)]
    return sorted(out)


def test_negatives_are_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=8) * rng.choice([0.1, 1])).tolist(), "x")
            for i in range(1500)]
    rows += [(1500 + i, i % 2, centres[0].tolist(), "copies") for i in range(300)]
    rows += [(2000, 1, [0.0] * 8, "zero"), (2010, None, rows[0][2], "x"), (2020, 1, None, "x"),
             (2030, 1, [None] * 8, "x"), (2040, 1, [math.nan] * 8, "x"), (2050, 1, [math.inf] * 8, "x"),
             (2060, 1, [1.0], "short"), (None, 1, rows[0][2], "x"), (2070, 9, rows[1][2], "only one of its label"),
             rows[10], (20, 3, rows[5][2], "repeated id")]
    table = spark.createDataFrame(rows, SCHEMA)
    for at_once in (40, 8192):
        found = hard_negatives(table, "vec_id % 10 = 0", at_once=at_once).collect()
        assert sorted(map(tuple, found)) == _expected(rows, 10)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0


def test_new_rows_are_sorted_with_those_of_their_own_request_only(monkeypatch):
    n, sorted_rows, lexsort = 2000, [], np.lexsort
    vectors = np.ones((n, 2))
    results = _Results(Requests(np.arange(n), np.arange(n), np.zeros(n, np.int64), vectors,
                                np.zeros(n), np.full(n, np.inf), True, 3))
    for i in range(3):
        results.add(np.arange(n), np.full(n, 5), np.full(n, 10 + i))
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_rows.append(len(keys[0])) or lexsort(keys))
    results.add(np.array([7]), np.array([5]), np.array([4]))
    assert sum(sorted_rows) <= 4
