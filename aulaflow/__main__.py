"""Run one job over a snapshot folder from the command line.

    python -m aulaflow <job> <snapshot folder> <output folder> [--csv] [--state-dir D]

The session is whatever ``spark-submit`` (or the local default) provides;
job state goes under ``spark.checkpoint.dir``, which must name a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from aulaflow.jobs import JOBS
from aulaflow.sinks.files import write_csv


def main() -> None:
    ap = argparse.ArgumentParser(prog="aulaflow")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("snapshot")
    ap.add_argument("output")
    ap.add_argument("--csv", action="store_true", help="write CSV with a byte-order mark")
    ap.add_argument("--state-dir", help="folder for job state when the session names none")
    a = ap.parse_args()
    spark = SparkSession.builder.appName(f"aulaflow-{a.job}").getOrCreate()
    if a.state_dir and not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(a.state_dir)
        spark.conf.set("spark.checkpoint.dir", a.state_dir)
    df = JOBS[a.job](spark, a.snapshot)
    if a.csv:
        write_csv(df, a.output)
    else:
        df.write.mode("errorifexists").parquet(a.output)


if __name__ == "__main__":
    main()
