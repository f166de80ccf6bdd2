"""Run one job from the command line and write its result as Parquet.

    python -m streamlens.run plans.orders.sliding_top_two /data/feeds /data/out/top_two
    python -m streamlens.run streaming.orders.top_spenders_stream /data/feeds /data/out/top --master local[8]

The job is named by its module path under ``streamlens`` and function name;
every job takes ``(spark, tables_dir)``. Spark settings can be given as
``--conf key=value``; ``spark.checkpoint.dir`` should name a shared folder
for stream jobs.
"""

from __future__ import annotations

import argparse
import importlib

from streamlens.session import build_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, not {job!r}")
    return getattr(importlib.import_module(f"streamlens.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a streamlens job and write its result.")
    parser.add_argument("job", help="module path and function, e.g. plans.orders.sliding_top_two")
    parser.add_argument("tables_dir", help="folder holding one <feed>.parquet table per feed")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted with spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions,
                          app_name=f"streamlens {args.job}", extra=extra)
    resolve(args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
