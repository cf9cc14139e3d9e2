"""Merging a batch of crawled rows into a stored board table.

Three policies, as the boards store them: the batch's latest row replaces
everything (``upsert_latest``), only the columns the batch carries change
(``upsert_columns``), or the first stored version wins
(``insert_if_absent``). Picking one row per key is a grouped ``max_by``, so
a key with many rows is combined map-side instead of being sorted in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str] | str) -> Column:
    cols = [order] if isinstance(order, str) else list(order)
    return F.struct(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])


def pick_per_key(df: DataFrame, key: str, order: Sequence[str] | str = "seq", latest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest (or, with ``latest=False``, least) ``order``."""
    cols = [c for c in df.columns if c != key]
    agg = F.max_by if latest else F.min_by
    out = df.groupBy(key).agg(agg(F.struct(*cols), _order(order)).alias("_r"))
    return out.select(*[F.col(key) if c == key else F.col("_r")[c].alias(c) for c in df.columns])


def upsert_latest(target: DataFrame, batch: DataFrame, key: str, order: Sequence[str] | str = "seq") -> DataFrame:
    """Target rows of keys absent from the batch, plus the batch's latest row per key, every column from it."""
    winners = pick_per_key(batch, key, order, latest=True)
    kept = target.join(batch.select(key).distinct(), key, "left_anti").select(*target.columns)
    return kept.unionByName(winners.select(*target.columns))


def upsert_columns(
    target: DataFrame, batch: DataFrame, key: str, order: Sequence[str] | str = "seq"
) -> DataFrame:
    """One row per key of either side; columns the batch carries come from it (NULLs included), others keep the target's.

    ``target`` is expected to hold one row per key. Columns only in the
    target are NULL for keys new in the batch.
    """
    winners = pick_per_key(batch, key, order, latest=True).withColumn("_in_batch", F.lit(True))
    t, b = target.alias("t"), winners.alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer")
    in_batch = F.coalesce(F.col("b._in_batch"), F.lit(False))
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"b.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in batch.columns:
            cols.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)


def insert_if_absent(
    target: DataFrame, batch: DataFrame, key: str, order: Sequence[str] | str = "seq"
) -> DataFrame:
    """The target unchanged plus the first batch row of each key the target lacks."""
    first = pick_per_key(batch, key, order, latest=False)
    new = first.join(target.select(key).distinct(), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def drop_known_titles(batch: DataFrame, target: DataFrame, title: str = "job_title", order: str = "seq") -> DataFrame:
    """Batch rows whose title (ignoring case) is neither stored nor seen earlier in the batch.

    Replayed copies (equal ``order``) count once; NULL titles are dropped.
    """
    rows = batch.filter(F.col(title).isNotNull()).dropDuplicates([order]).withColumn("_t", F.lower(F.col(title)))
    first = pick_per_key(rows, "_t", order, latest=False)
    known = target.select(F.lower(F.col(title)).alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    return first.join(known, "_t", "left_anti").drop("_t")
