"""Streaming crawled jumpit pages into a board table.

A micro-batch reads its pages once and writes only its own rows: judged
detail pages, company facts and, in the quarantine table, the rejected pages
with their reason. When the landed files are used up, the crawls that got new
pages are merged into the published table, which becomes a new version.

The folders of a micro-batch carry its number, so a batch repeated after a
failure replaces what it wrote before. A crawl is always merged with all its
stored pages, so neither their split into batches nor their order matters, and
a run that failed before publishing is made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from openroles import schemas
from openroles.operators.captures import judged_jumpit, jumpit_companies, merge_jumpit
from openroles.operators.merge import pick_per_key
from openroles.sources.versions import complete_versions, current_version, read_current, version_path, write_version

QUARANTINE = ("capture_id", "crawl_id", "source", "url", "final_url", "captured_at", "reason")


def read_parts(spark: SparkSession, folder: str, after: str = "") -> DataFrame:
    """The rows that finished micro-batches wrote below ``folder``, all or those after one."""
    return spark.read.parquet(*[version_path(folder, v) for v in complete_versions(spark, folder) if v > after])


def merge_new_crawls(spark: SparkSession, table: str, merged: str) -> DataFrame:
    """The published table with the postings of the crawls that got pages after micro-batch ``merged``.

    The crawls' numbers are a filter on the stored rows, which lets Parquet skip the files of all other crawls.
    """
    folders = [f"{table}/details", f"{table}/companies"]
    new = [read_parts(spark, folder, merged).select("crawl_id") for folder in folders]
    crawls = [r.crawl_id for r in new[0].union(new[1]).distinct().collect()]
    touched = merge_jumpit(*[read_parts(spark, folder).filter(F.col("crawl_id").isin(crawls)) for folder in folders])
    # A posting merged again replaces itself, since its company's page may have been new.
    both = read_current(spark, table).withColumn("_new", F.lit(0)).unionByName(touched.withColumn("_new", F.lit(1)))
    return pick_per_key(both, "recruit_url", ["date", "capture_id", "_new"]).drop("_new")


def stream_jumpit_captures(
    spark: SparkSession,
    landing: str,
    table: str,
    files_per_batch: int | None = None,
    schema: StructType = schemas.CRAWL_PAGES,
) -> DataFrame:
    """Reads every page file landed so far and returns the published board table.

    ``table`` holds the published versions and, below ``details``,
    ``companies`` and ``quarantine``, the rows of each micro-batch; the
    stream's checkpoint is kept beside them, so a later run goes on where
    this one ended.
    """

    def store(pages: DataFrame, batch_id: int) -> None:
        session, part = pages.sparkSession, f"{batch_id:012d}"

        def write(rows: DataFrame, name: str) -> str:
            path = version_path(f"{table}/{name}", part)
            rows.write.mode("overwrite").parquet(path)
            return path

        judged = session.read.parquet(write(judged_jumpit(pages), "details"))
        write(judged.filter(F.col("reason").isNotNull()).select(*QUARANTINE), "quarantine")
        write(jumpit_companies(pages), "companies")

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(landing).filter(F.col("source") == "jumpit")
    writer = pages.writeStream.foreachBatch(store).option("checkpointLocation", f"{table}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()

    stored = complete_versions(spark, f"{table}/companies")
    if not stored:
        return spark.createDataFrame([], schemas.JUMPIT_CAPTURES)
    merged = current_version(spark, table)
    if merged is None:
        rows = merge_jumpit(read_parts(spark, f"{table}/details"), read_parts(spark, f"{table}/companies"))
        write_version(spark, rows, table, stored[-1])
    elif merged != stored[-1]:
        write_version(spark, merge_new_crawls(spark, table, merged), table, stored[-1])
    return read_current(spark, table).drop("capture_id")
