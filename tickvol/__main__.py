"""Run one job from the command line.

    python -m tickvol features.book_features /data/volatility --show 20
    python -m tickvol linear.linear_job /data/volatility --out /shared/linear_metrics

The job is named ``<module>.<function>`` inside ``tickvol.plans`` and is called
with ``(spark, data_dir)``. Without ``--master`` the session comes from the
environment (``spark-submit``); ``--master local[*]`` starts a local one.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tickvol.session import local_session, shared_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickvol", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in tickvol.plans, e.g. features.book_features")
    parser.add_argument("data_dir", help="folder with book_train, book_test, trade_train and targets Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="start a session with this master, e.g. local[*]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as <module>.<function>")
    job = getattr(importlib.import_module(f"tickvol.plans.{module_name}"), function_name)

    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        spark = SparkSession.builder.getOrCreate()
        shared_dir(spark)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
