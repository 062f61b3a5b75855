"""Command line: run the rescheduling job and then the purchase catalog job.

    python -m cleanstar --data <input folder> --target <output folder> [--master local[8]]

Each job runs even if the other fails; one line per job reports its outcome and the
exit status is 1 when any job failed.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from cleanstar.plans.loads import run_all
from cleanstar.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cleanstar", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--target", required=True, help="folder the target tables are published under")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    existing = SparkSession.getActiveSession()
    spark = build_session(args.master)
    try:
        outcomes = run_all(spark, args.data, args.target)
    finally:
        if existing is None:
            spark.stop()
    for job, ok, rows in outcomes:
        print(f"{job}\t{'ok' if ok else 'failed'}\t{rows if rows is not None else '-'}")
    return 0 if all(ok for _, ok, _ in outcomes) else 1


if __name__ == "__main__":
    sys.exit(main())
