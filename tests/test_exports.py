"""CSV exports round-trip text byte for byte."""

from __future__ import annotations

import glob
import os

from aulaflow.plans.exports import export_csv
from aulaflow.runtime import fresh_dir

# Made-up rows for the test: every character CSV has to protect.
ROWS = [
    (1, "Ángela Muñoz", 'dice "hola", adiós; fin'),
    (2, "  espacios  ", "línea 1\nlínea 2\r\nlínea 3"),
    (3, "007", ""),
    (4, None, "x"),
    (5, "", None),
    (6, "a;b,c", '""'),
]
SCHEMA = "id bigint, subject string, content string"


def test_bom_csv_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = fresh_dir(spark, "test_csv")
    back = export_csv(df, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    first = sorted(glob.glob(os.path.join(path, "part-*.csv")))[0]
    with open(first, "rb") as f:
        assert f.read(3) == b"\xef\xbb\xbf"


def test_semicolon_csv_without_bom(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = fresh_dir(spark, "test_csv_semicolon")
    back = export_csv(df, path, SCHEMA, sep=";", bom=False)
    assert sorted(back.collect()) == sorted(df.collect())
    first = sorted(glob.glob(os.path.join(path, "part-*.csv")))[0]
    with open(first, "rb") as f:
        assert f.read(2) == b"id"
