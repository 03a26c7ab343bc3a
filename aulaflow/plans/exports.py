"""Report exports that are read back to prove they are lossless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulaflow.runtime import fresh_dir
from aulaflow.sinks.files import read_csv, write_csv
from aulaflow.sources.catalog import Catalog


def export_csv(df: DataFrame, path: str, schema: str, sep: str = ",",
               bom: bool = True) -> DataFrame:
    """Write ``df`` as CSV with header (and byte-order mark) and read the
    files back with ``schema``."""
    write_csv(df, path, sep=sep, bom=bom)
    return read_csv(df.sparkSession, path, schema, sep=sep, bom=bom)


def export_csv_run(spark: SparkSession, root: str) -> DataFrame:
    """Mail messages (id, subject, content) through a BOM CSV and back."""
    mail = Catalog(spark, root).mail_message.select("id", "subject", "content")
    return export_csv(mail, fresh_dir(spark, "export_csv"),
                      "id bigint, subject string, content string")
