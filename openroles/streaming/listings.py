"""Postings that a board has stopped listing, from a stream of crawled listing pages.

A micro-batch parses its listing pages once and writes only what they link to.
When the landed files are used up, the stored links are compared crawl by crawl.
The comparison depends on the stored rows only, so late crawls take their place
by time, and neither the split into batches nor a replayed batch matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from openroles import schemas
from openroles.operators.captures import page_links
from openroles.sources.versions import complete_versions, version_path

#: So many crawls without a posting make it vanished.
MISSED_CRAWLS = 2

_CATEGORY = ("source", "category_code")
_CRAWL = (*_CATEGORY, "crawl_id")


def listed_postings(pages: DataFrame) -> DataFrame:
    """Per listing page the addresses of the postings it links to; ``urls`` is NULL for a failed capture."""
    mine = pages.filter(F.col("kind") == "listing").select("capture_id", *_CRAWL, "kind", "url", "captured_at", "html")
    read = page_links(mine.withColumn("failed", F.col("html").isNull()))
    urls = F.when(~F.col("failed"), F.coalesce(F.array_distinct("links.url"), F.array().cast("array<string>")))
    return read.select("capture_id", *_CRAWL, "captured_at", urls.alias("urls"))


def vanished_postings(listings: DataFrame, missed: int = MISSED_CRAWLS) -> DataFrame:
    """Postings that the last ``missed`` or more crawls of a category no longer list.

    ``last_seen_at`` is the time of the last crawl that lists one and
    ``vanished_at`` that of the crawl that made it vanished. Crawls with a failed listing page don't count.
    """
    crawls = listings.groupBy(*_CRAWL).agg(F.min("captured_at").alias("at"), F.bool_or(F.col("urls").isNull()).alias("failed"))
    # One row per crawl and category from here on, however many pages a crawl has.
    order = Window.partitionBy(*_CATEGORY).orderBy("at", "crawl_id")
    crawls = crawls.filter(~F.col("failed")).select(
        *[F.col(c).alias(f"_{c}") for c in _CRAWL], "at", F.lead("at", missed).over(order).alias("vanished_at")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _CRAWL]
    seen = listings.select(*_CRAWL, F.explode("urls").alias("url")).join(crawls, same)
    last = seen.groupBy(*_CATEGORY, "url").agg(F.max(F.struct("at", "crawl_id", "vanished_at")).alias("last"))
    found = last.select(*_CATEGORY, "url", F.col("last.at").alias("last_seen_at"), "last.vanished_at")
    return found.filter(F.col("vanished_at").isNotNull())


def stream_vanished_postings(
    spark: SparkSession,
    landing: str,
    table: str,
    files_per_batch: int | None = None,
    schema: StructType = schemas.CRAWL_PAGES,
) -> DataFrame:
    """Reads every page file landed so far and returns the postings that have vanished.

    ``table`` keeps the links of each micro-batch and the stream's
    checkpoint; a later run parses new files only.
    """

    def store(pages: DataFrame, batch_id: int) -> None:
        # The folder carries the batch's number, so a repeated batch replaces its own rows.
        listed_postings(pages).write.mode("overwrite").parquet(version_path(f"{table}/listings", f"{batch_id:012d}"))

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing).writeStream.foreachBatch(store).option("checkpointLocation", f"{table}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    parts = [version_path(f"{table}/listings", v) for v in complete_versions(spark, f"{table}/listings")]
    if not parts:
        return vanished_postings(listed_postings(spark.createDataFrame([], schema)))
    return vanished_postings(spark.read.parquet(*parts))
