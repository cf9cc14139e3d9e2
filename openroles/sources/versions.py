"""Versioned Parquet tables with an atomic publish step.

A table folder holds one sub-folder per version (``v=<name>``) and a
``_CURRENT`` file naming the published version. Writers write a complete
new version, then replace ``_CURRENT`` by a rename, so readers see either
the old or the new version, never a partial one. Rewriting the same
version name (a retried batch) replaces that version before it is
published. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def current_version(spark: SparkSession, table: str) -> str | None:
    """Name of the published version of ``table``, or None when nothing is published."""
    fs, jvm = _fs(spark, table)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{table}/{_POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine().strip()
    finally:
        stream.close()


def version_path(table: str, version: str) -> str:
    return f"{table}/v={version}"


def read_current(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The published version of ``table``; None when nothing is published yet."""
    v = current_version(spark, table)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(table, v))


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Make ``version`` the published one by renaming a fresh pointer file over the old."""
    fs, jvm = _fs(spark, table)
    Path = jvm.org.apache.hadoop.fs.Path
    tmp = Path(f"{table}/_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    pointer = Path(f"{table}/{_POINTER}")
    # FileContext.rename with OVERWRITE is atomic on HDFS and local file systems.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opt = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, pointer, _rename_opts(jvm, opt))


def _rename_opts(jvm, opt):
    arr = jvm.java.lang.reflect.Array.newInstance(opt.getClass(), 1)
    arr[0] = opt
    return arr


def write_version(spark: SparkSession, df: DataFrame, table: str, version: str) -> DataFrame:
    """Write ``df`` as ``version`` of ``table``, publish it, and return the published data."""
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    publish(spark, table, version)
    return spark.read.parquet(path)


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Names of the fully written versions of ``table`` (published or not), sorted."""
    fs, jvm = _fs(spark, table)
    root = jvm.org.apache.hadoop.fs.Path(table)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            names.append(name[2:])
    return sorted(names)
