"""Dated snapshots of stored tables."""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def snapshot_table(df: DataFrame, path: str, as_of: _dt.date) -> int:
    """Write ``df`` as the ``snapshot_date=as_of`` partition of ``path`` and return the rows written.

    That date's folder is replaced as a whole, also by an empty table.
    """
    folder = os.path.join(path, f"snapshot_date={as_of.isoformat()}")
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).count()


def snapshot_tables(
    spark: SparkSession, tables: Mapping[str, callable], root: str, as_of: _dt.date
) -> DataFrame:
    """Snapshot each table (given as a loader) below ``root``; one row of status per table.

    A table that fails to load or write is reported as ``failed`` with no
    row count, and the others still run.
    """
    report = []
    for name, loader in tables.items():
        try:
            n = snapshot_table(loader(), os.path.join(root, name), as_of)
            report.append((name, as_of, n, "ok"))
        except Exception:
            report.append((name, as_of, None, "failed"))
    return spark.createDataFrame(
        report, "table_name string, snapshot_date date, rows_copied bigint, status string"
    )
