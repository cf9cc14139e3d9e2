"""Newest-first positions and neighbours within groups, safe against skew.

A window partitioned by the group (a board, a profile and board, a URL)
sends each group to one task, and a group may hold a large share of all
rows: one board, one crawl hour, or thousands of replayed copies of one
row. This module orders rows without ever putting a whole group in one
task:

1. Exact copies are collapsed to one row with a count. This is a grouped
   count, combined map-side, so a hot group of copies never meets in one
   task.
2. The distinct rows are range-partitioned on (group, time, seq). The key
   is unique after step 1, so every range holds about the same number of
   rows however the groups are sized. The ranges are written once to the
   shared folder, which fixes each row's range for the rest of the job.
3. Rows are numbered inside their own range (a window per range and group).
4. A group that continues from an earlier range needs that range's row
   count and last value. Only the first and last group of each range can
   continue, so the stitching table has at most two rows per range. It is
   broadcast: its size is bounded by the number of ranges, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openroles.session import materialize

# Copies of one row expanded by one task; larger groups of copies are cut
# into chunks of this size that are spread over tasks first.
COPY_CHUNK = 100_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _order(time_col: str, seq_col: str, seq_desc: bool) -> list[Column]:
    seq = F.col(seq_col).desc_nulls_last() if seq_desc else F.col(seq_col).asc_nulls_first()
    return [F.col(time_col).desc_nulls_last(), seq]


def _last_key(time_col: str, seq_col: str, seq_desc: bool) -> Column:
    """A struct whose maximum marks the last row of a group in ``_order``."""
    t = F.col(time_col).cast("timestamp_ntz")
    s = F.col(seq_col)
    parts = [t.isNull(), -F.timestamp_diff("MICROSECOND", _epoch(), t)]
    parts += [s.isNull(), -s] if seq_desc else [s]
    return F.struct(*parts)


def _keys_match(cols: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of each column with its ``prefix``-renamed copy on the other side."""
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = e if cond is None else cond & e
    return cond


def expand_copies(df: DataFrame, copies: str, index: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy: ``index`` runs from 1 to ``copies``.

    Rows with more than ``chunk`` copies are first cut into chunks, which
    are spread over tasks before they are expanded, so a large group of
    copies is expanded by many tasks.
    """
    small = df.filter(F.col(copies) <= chunk).withColumn(
        index, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies).cast("bigint")))
    )
    n_chunks = F.floor((F.col(copies) - 1) / chunk)
    big = df.filter(F.col(copies) > chunk).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)))
    big = big.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col(copies).cast("bigint"), (F.col("_chunk") + 1) * chunk)
    big = big.withColumn(index, F.explode(F.sequence(lo, hi))).drop("_chunk")
    return small.unionByName(big)


def newest_first_context(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    seq_col: str = "seq",
    value_col: str | None = None,
    seq_desc: bool = False,
    expand: bool = True,
    distinct_rows: bool = False,
    prefix: str = "_o",
) -> DataFrame:
    """Add the newest-first position and the previous row's value per group.

    Rows of each group are ordered by ``time_col`` descending (NULLs last),
    then ``seq_col`` ascending (NULLs first), or descending with
    ``seq_desc`` (NULLs last), which is the exact reverse of an oldest-first
    order. Adds ``{prefix}_pos`` (1-based position, a bigint, since one
    group may hold billions of rows), and when ``value_col``
    is given ``{prefix}_has_prev`` (a previous row exists) and
    ``{prefix}_prev`` (its value, which may be NULL).

    With ``expand`` every input row comes back (a copy's previous row is
    the copy before it). Without it, exact copies come back once, with the
    count in ``{prefix}_copies`` and the context of the first copy.
    ``distinct_rows`` states that ``df`` holds no exact copies (as after the
    consecutive-company rule), which skips collapsing them.
    """
    spark = df.sparkSession
    g = list(group_cols)
    cols = df.columns
    copies, pid = f"{prefix}_copies", f"{prefix}_pid"
    order = _order(time_col, seq_col, seq_desc)

    if distinct_rows:
        distinct = df.withColumn(copies, F.lit(1).cast("bigint"))
    else:
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))
    ranged = distinct.repartitionByRange(*[F.col(c).asc_nulls_first() for c in g], *order)
    ranged = materialize(ranged.withColumn(pid, F.spark_partition_id()), spark, "ordered-ranges")

    # The first and last group of each range: the only ones that can span ranges.
    gkey = F.struct(*[F.col(c) for c in g])
    ends = ranged.groupBy(pid).agg(F.min(gkey).alias("_first"), F.max(gkey).alias("_last"))
    bounds = ends.select(pid, F.explode(F.array("_first", "_last")).alias("_g")).distinct()
    bounds = bounds.select(F.col(pid).alias(f"_b_{pid}"), *[F.col("_g")[c].alias(f"_b_{c}") for c in g])
    at_bounds = ranged.join(F.broadcast(bounds), _keys_match([pid, *g], "_b_"), "left_semi")

    # Per boundary (range, group): rows before it in earlier ranges and the value that precedes it.
    cnt, last, offset = f"{prefix}_cnt", f"{prefix}_last", f"{prefix}_offset"
    aggs = [F.sum(copies).alias(cnt)]
    if value_col is not None:
        aggs.append(F.max_by(F.col(value_col), _last_key(time_col, seq_col, seq_desc)).alias(last))
    summary = at_bounds.groupBy(pid, *g).agg(*aggs)
    w_b = Window.partitionBy(*g).orderBy(pid)
    summary = summary.withColumn(
        offset, F.coalesce(F.sum(cnt).over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    keep = [pid, *g, offset]
    if value_col is not None:
        summary = summary.withColumn(f"{prefix}_bprev", F.lag(last).over(w_b)).withColumn(
            f"{prefix}_bhas", F.row_number().over(w_b) > 1
        )
        keep += [f"{prefix}_bprev", f"{prefix}_bhas"]
    summary = summary.select(*[F.col(c).alias(f"_s_{c}") if c in (pid, *g) else F.col(c) for c in keep])

    # Positions inside each range and group.
    w_in = Window.partitionBy(pid, *g).orderBy(*order)
    before = F.coalesce(F.sum(copies).over(w_in.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    local = ranged.withColumn(f"{prefix}_before", before)
    if value_col is not None:
        local = local.withColumn(f"{prefix}_prev_in", F.lag(value_col).over(w_in)).withColumn(
            f"{prefix}_first_in", F.row_number().over(w_in) == 1
        )

    out = local.join(F.broadcast(summary), _keys_match([pid, *g], "_s_"), "left").drop(
        *[f"_s_{c}" for c in (pid, *g)]
    )
    first_pos = F.col(f"{prefix}_before") + F.coalesce(F.col(offset), F.lit(0)) + 1
    if value_col is not None:
        first_in = F.col(f"{prefix}_first_in")
        first_has = F.when(first_in, F.coalesce(F.col(f"{prefix}_bhas"), F.lit(False))).otherwise(F.lit(True))
        first_prev = F.when(first_in, F.col(f"{prefix}_bprev")).otherwise(F.col(f"{prefix}_prev_in"))
        out = out.withColumn(f"{prefix}_fhas", first_has).withColumn(f"{prefix}_fprev", first_prev)
    out = out.withColumn(f"{prefix}_fpos", first_pos)
    helpers = [pid, offset, f"{prefix}_before", f"{prefix}_prev_in", f"{prefix}_first_in", f"{prefix}_bprev",
               f"{prefix}_bhas", f"{prefix}_fhas", f"{prefix}_fprev", f"{prefix}_fpos", f"{prefix}_k"]

    if expand and not distinct_rows:
        out = expand_copies(out, copies, f"{prefix}_k")
        k = F.col(f"{prefix}_k")
        out = out.withColumn(f"{prefix}_pos", (F.col(f"{prefix}_fpos") + k - 1).cast("bigint"))
        if value_col is not None:
            out = out.withColumn(f"{prefix}_has_prev", F.when(k == 1, F.col(f"{prefix}_fhas")).otherwise(F.lit(True)))
            out = out.withColumn(
                f"{prefix}_prev", F.when(k == 1, F.col(f"{prefix}_fprev")).otherwise(F.col(value_col))
            )
        out = out.drop(copies)
    else:
        if expand:
            out = out.drop(copies)
        out = out.withColumn(f"{prefix}_pos", F.col(f"{prefix}_fpos").cast("bigint"))
        if value_col is not None:
            out = out.withColumn(f"{prefix}_has_prev", F.col(f"{prefix}_fhas")).withColumn(
                f"{prefix}_prev", F.col(f"{prefix}_fprev")
            )
    return out.drop(*[h for h in helpers if h in out.columns])

