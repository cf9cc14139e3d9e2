"""Reading stored tables with declared schemas."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from openroles import schemas


#: Files found to carry the declared types, by session and schema.
_CHECKED: dict[tuple[str, str], set[str]] = {}


class SchemaDrift(ValueError):
    """A stored file does not carry the declared column types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def _types(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(found: StructType, declared: StructType, location: str) -> None:
    """Raise ``SchemaDrift`` unless every declared column exists with its declared type."""
    have = _types(found)
    problems = []
    for name, typ in _types(declared).items():
        if name not in have:
            problems.append(f"{name} missing")
        elif have[name] != typ:
            problems.append(f"{name} is {have[name]}, declared {typ}")
    if problems:
        raise SchemaDrift(f"{location}: " + "; ".join(problems))


def scan_table(
    spark: SparkSession, location: str, schema: StructType, validate: bool = True
) -> DataFrame:
    """Read a Parquet table with a declared schema.

    With ``validate`` the footers of its files are compared with the declared
    types first (a metadata read), so one drifted file fails the job instead of
    being coerced or silently read as NULLs. A session checks every file once;
    a file replaced under its own name is not checked again.
    """
    rows = spark.read.schema(schema).parquet(location)
    if validate:
        checked = _CHECKED.setdefault((spark.sparkContext.applicationId, schema.simpleString()), set())
        new = [path for path in rows.inputFiles() if path not in checked]
        if not new and checked:
            return rows
        try:
            found = spark.read.option("mergeSchema", "true").parquet(*new or [location]).schema
        except Py4JJavaError as error:
            if "MERGE_SCHEMA" not in str(error).upper():
                raise
            raise SchemaDrift(f"{location}: its files differ in their column types") from error
        check_schema(found, schema, location)
        checked.update(new)
    return rows


def load(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read the stored table ``name`` below ``root`` with its declared schema."""
    return scan_table(spark, table_path(root, name), schemas.TABLES[name], validate)


def load_boards(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four stored board tables by board name."""
    return {name: load(spark, root, name) for name in ("saramin", "incruit", "new_wanted", "jumpit")}


def scan_page_snapshots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured pages with their URL, final URL, kind and capture time.

    ``fmt`` is ``parquet`` or ``json`` for tables of captures, or ``text``
    for a folder of loose HTML files, one page per file; then the file path
    is the URL and the file's modification time the capture time.
    """
    if fmt == "parquet":
        return scan_table(spark, path, schemas.PAGE_SNAPSHOTS)
    if fmt == "json":
        return spark.read.schema(schemas.PAGE_SNAPSHOTS).json(path)
    if fmt == "text":
        raw = spark.read.text(path, wholetext=True).select(
            F.col("value").alias("html"),
            F.col("_metadata.file_path").alias("url"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
        return raw.select(
            F.lit(None).cast("bigint").alias("crawl_id"),
            F.lit(None).cast("string").alias("source"),
            F.lit(None).cast("string").alias("kind"),
            "url",
            F.col("url").alias("final_url"),
            F.lit(None).cast("int").alias("category_code"),
            F.lit(None).cast("int").alias("page_no"),
            F.col("modified").cast("timestamp_ntz").alias("captured_at"),
            "html",
        )
    raise ValueError(f"unknown capture format {fmt!r}")


def scan_optout_sheet(spark: SparkSession, path: str) -> DataFrame:
    """An exported opt-out sheet as strings.

    CSV exports skip the header and tolerate short rows; a Parquet export is
    read with its declared schema.
    """
    if path.endswith(".parquet"):
        return scan_table(spark, path, schemas.OPTOUT_SHEET)
    return spark.read.csv(path, header=True, schema=schemas.OPTOUT_SHEET, mode="PERMISSIVE")
