"""Incremental runs as Structured Streaming queries.

Landed files are read as a file stream. For board rows and probe status each
micro-batch writes only its own winners, beside the stream's checkpoint;
when the landed files are used up, they are merged into the versioned table
(``sources.versions``) once. The probe status keeps its running aggregate in
the stream's state store; the board merge needs no state but the table.
Both merges are idempotent, so a batch or a merge repeated after a failure
changes nothing. Page captures go through the whole page ingest, which reads
the table as earlier batches left it, so they publish a version per batch.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from openroles import schemas
from openroles.functions.text import probe_is_closed
from openroles.operators.cleaning import job_category_labels
from openroles.operators.ingest import ingest_board
from openroles.operators.merge import pick_per_key
from openroles.sources.versions import (
    complete_versions, current_version, publish, read_current, version_path, write_version,
)


def _stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None, fmt: str):
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _write_part(rows: DataFrame, parts: str, batch_id: int) -> None:
    """Writes a micro-batch's rows under its number, so a repeated batch replaces its own rows."""
    rows.write.mode("overwrite").parquet(version_path(parts, f"{batch_id:012d}"))


def _merge_parts(
    spark: SparkSession, parts: str, table: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> DataFrame | None:
    """Publishes ``merge(table, new rows)`` if micro-batches were written since the last merge; the published table.

    The new rows carry their batch number as ``v``.
    """
    merged = current_version(spark, parts) or ""
    new = [v for v in complete_versions(spark, parts) if v > merged]
    if new:
        rows = spark.read.option("basePath", parts).parquet(*[version_path(parts, v) for v in new])
        write_version(spark, merge(read_current(spark, table), rows), table, f"{new[-1]}-{uuid.uuid4().hex[:8]}")
        publish(spark, parts, new[-1])
    return read_current(spark, table)


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    key: str = "recruit_url",
    order: Sequence[str] = ("date", "seq"),
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame | None:
    """Merge every file landed so far into ``table``: one row per key, the greatest ``order`` wins.

    Runs until the landed files are consumed (``availableNow``) and returns
    the published table. A late or replayed file cannot replace a row with
    a newer one, since the merge keeps the greatest (time, seq).
    """

    parts = f"{checkpoint}/parts"

    def store(batch: DataFrame, batch_id: int) -> None:
        _write_part(pick_per_key(batch, key, list(order)), parts, batch_id)

    def merge(current: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.drop("v")
        combined = new if current is None else current.unionByName(new.select(*current.columns))
        return pick_per_key(combined, key, list(order))

    _run(_stream(spark, landing, schema, files_per_batch, fmt).writeStream.foreachBatch(store), checkpoint)
    return _merge_parts(spark, parts, table, merge)


def probe_status_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame | None:
    """Keep ``table`` as one row per URL: closed if any probe so far failed or showed a closed marker, and the probe count.

    The running aggregate lives in the stream's state store; the newest
    updated rows (absolute values, not deltas) replace those URLs' rows, so
    a restart or a replayed batch never counts a probe twice.
    """
    probes = _stream(spark, landing, schema, files_per_batch, fmt)
    agg = probes.groupBy("url").agg(
        F.bool_or(probe_is_closed("button_text", "fetch_ok")).alias("closed"),
        F.count(F.lit(1)).alias("probes"),
    )

    parts = f"{checkpoint}/parts"

    def store(updates: DataFrame, batch_id: int) -> None:
        _write_part(updates, parts, batch_id)

    def merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        newest = pick_per_key(updates, "url", "v").drop("v")
        return newest if current is None else current.join(newest, "url", "left_anti").unionByName(newest)

    _run(agg.writeStream.outputMode("update").foreachBatch(store), checkpoint)
    return _merge_parts(spark, parts, table, merge)


def _batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def incremental_page_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    source: str,
    as_of: _dt.date,
    seed: DataFrame | None = None,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame | None:
    """Merge newly landed page captures of one board into its versioned board table.

    Each micro-batch runs the page ingest (quarantine, extraction, assembly,
    numbering and the board's merge policy) against the table as the
    earlier batches left it, starting from ``seed`` (the stored table) when
    nothing is published yet, and publishes the result as the batch's own
    version. A batch replayed after a failure starts again from that same
    earlier version, so it publishes the same rows instead of merging twice,
    and a capture replaces a stored row only when it was crawled later, so a
    late file never overwrites a newer row.
    """

    def merge(pages: DataFrame, batch_id: int) -> None:
        session = pages.sparkSession
        mine = _batch_version(batch_id)
        earlier = [v for v in complete_versions(session, table) if v.startswith("b") and v < mine]
        if earlier:
            base = session.read.parquet(version_path(table, earlier[-1]))
        elif seed is not None:
            base = seed
        else:
            base = session.createDataFrame([], schemas.TABLES[source])
        merged = ingest_board(session, pages, base, source, as_of, job_category_labels(session), newer_only=True)
        write_version(session, merged, table, mine)

    stream = _stream(spark, landing, schemas.PAGE_SNAPSHOTS, files_per_batch, fmt)
    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return read_current(spark, table)
