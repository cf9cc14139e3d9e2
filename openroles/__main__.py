"""Run one job over a folder of stored tables and write its result as Parquet.

    spark-submit --py-files openroles.zip -m openroles weekly_digest \\
        --root s3a://bucket/tables --out s3a://bucket/results/digest --as-of 2024-10-15

or ``python -m openroles ...`` on a machine with PySpark. The session takes
the cluster's settings (including ``spark.checkpoint.dir``); ``--out`` must
not exist yet.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
from collections.abc import Sequence

from openroles.plans import jobs


def job_names() -> list[str]:
    """Jobs that take (spark, root) and return a DataFrame."""
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation == "DataFrame":
            out.append(name)
    return sorted(out)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="openroles", description="Run one job and write its result as Parquet.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet for every stored table")
    parser.add_argument("--out", required=True, help="where to write the result; must not exist")
    parser.add_argument("--as-of", type=_dt.date.fromisoformat, help="as-of date (yyyy-mm-dd) for jobs that take one")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no as-of date")
        kwargs["as_of"] = args.as_of

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"openroles-{args.job}").getOrCreate()
    fn(spark, args.root, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
