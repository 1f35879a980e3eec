"""Run one job from the command line: ``python -m plateflow JOB BASE_DIR [--out PATH] [--show N]``.

``python -m plateflow live BASE_DIR --kafka SERVERS --state PATH`` keeps the four result tables current from the live
topic until it is stopped.

The Spark session comes from ``spark-submit`` or the environment; jobs that keep state or write tables need
``spark.checkpoint.dir`` (for example ``--conf spark.checkpoint.dir=hdfs:///shared/plateflow``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from plateflow.plans.catalog import JOBS
from plateflow.plans.streams import keep_tables_current


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plateflow", description="Run a plateflow job over a table directory.")
    parser.add_argument("job", choices=[*sorted(JOBS), "live"])
    parser.add_argument("base_dir", help="folder holding plate_messages.parquet and the other tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--kafka", help="bootstrap servers of the live topic")
    parser.add_argument("--state", help="shared folder for the live job's offsets, state and tables")
    args = parser.parse_args(argv)
    if args.job == "live" and not (args.kafka and args.state):
        parser.error("live needs --kafka and --state")

    spark = SparkSession.builder.appName(f"plateflow-{args.job}").getOrCreate()
    if args.job == "live":
        keep_tables_current(spark, args.base_dir, args.kafka, args.state)
        return
    result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
