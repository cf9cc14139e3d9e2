"""The digest send log: reading, appending runs and the nested export.

The log is kept as flat rows partitioned by run, one row per logged
posting: ``run_id``, ``run_ts``, ``profile``, ``board`` (display name),
the sort keys ``k1`` and ``k2`` of the posting within its board's list, and
``item`` (the logged strings: company, deadline, title, url, crawl time). Empty profiles and boards of a
run are kept as rows with NULL board or item, so the nested form round-trips
exactly. Each run is its own partition, so appending a run rewrites only
that run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openroles.config import BOARDS, KNOWN_PROFILES
from openroles.functions.text import log_time_text

def _epoch() -> Column:
    """Sort key origin of logged crawl times (naive, like the times themselves)."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


FLAT_COLUMNS = ("run_id", "run_ts", "profile", "board", "k1", "k2", "item")


def run_id_of(run_ts: Column | str) -> Column:
    """Partition value of a run: the digits of its timestamp text."""
    c = F.col(run_ts) if isinstance(run_ts, str) else run_ts
    return F.regexp_replace(c, "[^0-9]", "")


def flatten_runs(runs: DataFrame) -> DataFrame:
    """Nested runs (``run_ts``, ``data``) to flat log rows."""
    p = runs.select("run_ts", F.explode_outer("data").alias("profile", "boards"))
    b = p.select("run_ts", "profile", F.explode_outer("boards").alias("board", "items"))
    i = b.select("run_ts", "profile", "board", F.posexplode_outer("items").alias("pos", "item"))
    return i.select(run_id_of("run_ts").alias("run_id"), "run_ts", "profile", "board",
                    F.col("pos").cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"), "item")


def nest_runs(flat: DataFrame) -> DataFrame:
    """Flat log rows back to one row per run with the nested ``data`` map."""
    boards = flat.groupBy("run_ts", "profile", "board").agg(
        F.array_sort(F.collect_list(F.struct("k1", "k2", "item"))).alias("entries")
    ).select(
        "run_ts", "profile", "board",
        F.transform(F.filter("entries", lambda e: e["k1"].isNotNull()), lambda e: e["item"]).alias("items"),
    )
    profiles = boards.groupBy("run_ts", "profile").agg(
        F.map_from_entries(
            F.filter(F.collect_list(F.struct("board", "items")), lambda e: e["board"].isNotNull())
        ).alias("boards")
    )
    return profiles.groupBy("run_ts").agg(
        F.map_from_entries(
            F.filter(F.collect_list(F.struct("profile", "boards")), lambda e: e["profile"].isNotNull())
        ).alias("data")
    )


def board_source(display: Column | str) -> Column:
    """Board name of a display name; unknown names give NULL."""
    c = F.col(display) if isinstance(display, str) else display
    out = None
    for b in BOARDS:
        cond = c == b.display_name
        out = F.when(cond, F.lit(b.source)) if out is None else out.when(cond, F.lit(b.source))
    return out.otherwise(F.lit(None).cast("string"))


def board_display(source: Column | str) -> Column:
    """Display name of a board."""
    c = F.col(source) if isinstance(source, str) else source
    out = None
    for b in BOARDS:
        cond = c == b.source
        out = F.when(cond, F.lit(b.display_name)) if out is None else out.when(cond, F.lit(b.display_name))
    return out.otherwise(c)


def read_send_log(runs: DataFrame, profiles: tuple[str, ...] = KNOWN_PROFILES) -> DataFrame:
    """One row per logged posting of every run, profile and board.

    ``runs`` is either nested (``run_ts``, ``data``) or flat log rows. Only
    known profiles are read, lists with fewer than 3 items are ignored and
    missing positions are NULL.
    """
    flat = flatten_runs(runs) if "data" in runs.columns else runs
    f = flat.filter(
        F.col("profile").isin(list(profiles)) & F.col("k1").isNotNull() & (F.size("item") >= 3)
    )
    return f.select(
        F.to_timestamp_ntz(F.col("run_ts")).alias("run_ts"),
        "profile",
        board_source("board").alias("source"),
        F.get("item", 0).alias("company"),
        F.get("item", 1).alias("deadline"),
        F.get("item", 2).alias("title"),
        F.get("item", 3).alias("url"),
        F.get("item", 4).alias("crawled_at"),
    )


def selection_to_log_rows(selection: DataFrame, run_ts: str) -> DataFrame:
    """Selected postings as flat log rows of one run.

    ``selection`` has profile, source, seq, company, deadline, title, url and
    crawled_at; each board's list is ordered newest first, then by seq. The
    order is kept as sort keys, so no window over a whole board is needed.
    """
    return selection.select(
        run_id_of(F.lit(run_ts)).alias("run_id"),
        F.lit(run_ts).alias("run_ts"),
        "profile",
        board_display("source").alias("board"),
        (-F.timestamp_diff("MICROSECOND", _epoch(), F.col("crawled_at"))).alias("k1"),
        F.col("seq").cast("bigint").alias("k2"),
        F.array(
            "company", "deadline", "title", "url", log_time_text("crawled_at")
        ).alias("item"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_runs(flat: DataFrame, path: str) -> None:
    """Write flat log rows; each run present in ``flat`` replaces its partition."""
    (
        flat.select(*FLAT_COLUMNS)
        .repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Flat log rows of every run stored at ``path``."""
    return spark.read.parquet(path).select(*FLAT_COLUMNS)


def append_send_log(
    spark: SparkSession,
    selection: DataFrame,
    run_ts: str,
    path: str,
    seed: DataFrame | None = None,
    profiles: Sequence[str] = (),
) -> DataFrame:
    """Record one run's selection under ``run_ts`` and return the flat log.

    A log that does not exist yet starts from ``seed`` (nested runs, such as
    an exported log). ``profiles`` lists the profiles the run covers, so
    that one with nothing selected is logged with no boards. Re-running with the same ``run_ts`` replaces that run.
    """
    open_send_log(spark, path, seed)
    run_id = run_id_of(F.lit(run_ts))
    # The run's own marker row keeps a run with an empty selection in the log.
    markers = [(None, None), *((p, None) for p in profiles)]
    empty = spark.createDataFrame(markers, "profile string, board string").select(
        run_id.alias("run_id"), F.lit(run_ts).alias("run_ts"), "profile", "board",
        F.lit(None).cast("bigint").alias("k1"), F.lit(None).cast("bigint").alias("k2"),
        F.lit(None).cast("array<string>").alias("item"),
    )
    write_runs(selection_to_log_rows(selection, run_ts).unionByName(empty), path)
    return read_runs(spark, path)


def export_send_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored log in its nested form: one row per run with ``data``."""
    return nest_runs(read_runs(spark, path))


def open_send_log(spark: SparkSession, path: str, seed: DataFrame | None = None) -> DataFrame:
    """Flat rows of the log at ``path``, started from ``seed`` (nested runs) when it does not exist yet."""
    if not _exists(spark, path):
        if seed is None:
            return spark.createDataFrame([], flat_schema())
        write_runs(flatten_runs(seed), path)
    return read_runs(spark, path)


def flat_schema() -> str:
    """DDL of flat log rows."""
    return (
        "run_id string, run_ts string, profile string, board string, k1 bigint, k2 bigint, "
        "item array<string>"
    )
