"""Run one query: ``python -m revlens <module>.<query> <base_dir> [--rows N] [--out PATH]``.

``<module>`` is one of the modules in ``revlens.plans`` (cleaning, text,
keywords, sentiment, themes, warehouse, landing, streams). The result is shown,
or written as Parquet to ``--out`` (which must not exist yet).

Under ``spark-submit`` the query runs on the cluster that the submission names;
its ``spark.checkpoint.dir`` must be shared storage. With ``--cores`` it runs locally.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from revlens.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlens")
    parser.add_argument("query", help="plans module and query function, e.g. cleaning.review_cleaning_job")
    parser.add_argument("base_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--cores", type=int, help="run locally on so many cores")
    args = parser.parse_args(argv)

    module, _, name = args.query.partition(".")
    query = getattr(importlib.import_module(f"revlens.plans.{module}"), name)
    spark = local_session(cores=args.cores) if args.cores else SparkSession.builder.appName("revlens").getOrCreate()
    result = query(spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
