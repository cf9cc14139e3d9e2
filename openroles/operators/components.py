"""Connected components of a link table, computed by Spark in rounds.

Each round joins every node to its smallest neighbour (alternating large-star
and small-star steps), so chains shorten quickly and no component is ever
gathered in one task or on the driver. The links of a round are written to the
shared folder, which cuts the lineage and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For every linked node its component, the smallest node reachable: columns ``node``, ``component``.

    ``links`` has two columns of one ordered type, in any direction and with
    repeats. Nodes that are the smallest of their component, or have no link,
    are left out.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns[:2])
    high = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    edges = materialize(high, spark, "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = materialize(small.union(nearest).distinct(), spark, "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the links; two equal rounds mean that nothing moves any more."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
