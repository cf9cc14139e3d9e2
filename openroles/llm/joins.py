"""Joins that stay even although a few keys hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it has at least this part of the counted rows; so there are at most so many common keys.
COMMON_KEYS = 1_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key`` (a string); NULL where it has none.

    ``uses`` names the column of ``table`` that counts the key's rows in
    ``rows``; it is left out of the result. Common keys, at most
    :data:`COMMON_KEYS`, are broadcast and their rows stay where they are.
    The others are joined by Spark's own choice, and none of them is large.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    common = F.col(uses) * COMMON_KEYS >= total
    found = F.struct(*[c for c in table.columns if c not in (key, uses)])
    # Rows of a common key get a key of their own, which spreads them over the tasks of the second join.
    own = F.concat(F.lit("\0"), F.monotonically_increasing_id().cast("string"))
    held = table.filter(common).select(F.col(key), found.alias("_common"))
    other = table.filter(~common).select(F.col(key).alias("_key"), found.alias("_other"))
    joined = rows.join(F.broadcast(held), key, "left")
    joined = joined.withColumn("_key", F.when(F.col("_common").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(own))
    joined = joined.join(other, "_key", "left").withColumn("_found", F.coalesce("_common", "_other"))
    return joined.select(*rows.columns, "_found.*")
