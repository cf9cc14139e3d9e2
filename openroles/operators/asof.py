"""Joining each row with the latest earlier row of another table.

A window per key would gather a key's whole history in one task. Here both
tables are merged into one series, range-partitioned by key and time, so a key
with a large share of all rows is spread over ranges. Each range carries its
last value forward by itself; where a key goes on from an earlier range, its
last value there comes from a table with at most two rows per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openroles.session import materialize


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, tie: str, found: str) -> DataFrame:
    """``rows`` with a struct ``found`` of the latest event of the same ``key`` at or before ``time``, or NULL.

    ``events`` has the columns ``key``, ``event_time`` and others; of events
    at the same time that with the greatest ``tie`` counts. NULL times come
    before all others, and a NULL key matches no event.
    """
    row, event = F.struct(*rows.columns), F.struct(*events.columns)
    kinds = {"row": rows.schema.simpleString(), "event": events.schema.simpleString()}
    # At the same time events come first, so that rows see them.
    series = rows.select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.xxhash64(*rows.columns).alias("_tie"),
        row.alias("_row"), F.lit(None).cast(kinds["event"]).alias("_event"),
    ).unionByName(
        events.filter(F.col(key).isNotNull()).select(
            F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(0).alias("_kind"), F.col(tie).cast("long").alias("_tie"),
            F.lit(None).cast(kinds["row"]).alias("_row"), event.alias("_event"),
        )
    )
    order = ["_time", "_kind", "_tie"]
    series = series.repartitionByRange("_key", *order).withColumn("_range", F.spark_partition_id())
    series = materialize(series, rows.sparkSession, "merged-series")

    # A key can only go on from an earlier range where it is the first of a range.
    ends = series.groupBy("_range").agg(F.min(F.struct("_key")).alias("a"), F.max(F.struct("_key")).alias("b"))
    ends = ends.select("_range", F.explode(F.array("a", "b")).alias("end")).distinct().select("_range", "end._key")
    held = series.filter(F.col("_event").isNotNull()).join(F.broadcast(ends), ["_range", "_key"])
    held = held.groupBy("_range", "_key").agg(F.max_by("_event", F.struct(*order)).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.join(held, ["_range", "_key"], "left")
    carried = carried.select("_range", "_key", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    inside = Window.partitionBy("_range", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = series.withColumn("_seen", F.last("_event", ignorenulls=True).over(inside)).filter(F.col("_row").isNotNull())
    joined = seen.join(F.broadcast(carried), ["_range", "_key"], "left")
    return joined.select("_row.*", F.coalesce("_seen", "_carried").alias(found))
