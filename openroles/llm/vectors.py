"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots) in order
of similarity. Inverted lists hold the vectors that share two of their leading
pivots, so a candidate is retrieved by its number of shared pivots and not by
comparing everything. The number of pivots grows with the square root of the
table, which keeps the lists short. Candidates are then verified by their exact cosine in
double precision. A link that several lists find is counted in one of them.

Exact copies are compared once and counted as often as they occur. A list that
is too long for one task is compared tile by tile in several tasks, which
loses no candidate.

Edge cases: vectors that are NULL, empty, zero or hold NULL or non-finite
components link with nothing and form their own component; vectors of
different length never link; an empty table gives an empty result. Only the id
and vector columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.llm.batches import hashed_sample
from openroles.llm.components import connected_components, join_roots
from openroles.llm.simhash import whole_groups
from openroles.session import materialize

LEAST_COSINE = 0.95
#: Reference vectors of a small table, and for each unit of the square root of a larger one.
PIVOTS = 128
PIVOTS_BY_ROOT = 2.25
#: Every vector is compared with all pivots and the driver chooses them, so there are no more than these.
#: Only tables above 13 million vectors reach this; their longer lists are still compared whole.
MOST_PIVOTS = 8_192
#: Pivots are chosen from so many times as many vectors, drawn by a hash of their ids.
DRAWN = 8
#: No two pivots are more alike than this, so that close vectors rank them alike.
PIVOT_COSINE = 0.6
#: Leading pivots that describe a vector; two shared ones make a candidate.
LEADING = 4
#: Vectors of one list that a task compares at once.
TILE_ROWS = 4_096
PACK_ROWS = 512


def unit_vectors(values: pd.Series) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    rows = np.stack([np.asarray(v, np.float64) for v in values])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pivot_count(vectors: int) -> int:
    """How many pivots describe a table of so many different vectors."""
    return min(MOST_PIVOTS, max(PIVOTS, round(PIVOTS_BY_ROOT * vectors**0.5)))


def choose_pivots(drawn: np.ndarray, n_pivots: int) -> np.ndarray:
    """The first drawn vectors that differ enough from those chosen before."""
    chosen, found = np.empty((min(n_pivots, len(drawn)), drawn.shape[1])), 0
    for vector in drawn:
        if found == len(chosen):
            break
        if not found or (chosen[:found] @ vector).max() < PIVOT_COSINE:
            chosen[found] = vector
            found += 1
    return chosen[:found]


def list_keys(vectors: np.ndarray, pivots: np.ndarray, leading: int) -> np.ndarray:
    """For every vector one number for each pair of its nearest pivots."""
    leading = min(leading, len(pivots))
    near = np.empty((len(vectors), leading), np.int64)
    step = max(1, 4_000_000 // len(pivots))  # bounds the similarities held at once
    for at in range(0, len(vectors), step):
        alike = vectors[at : at + step] @ pivots.T
        near[at : at + step] = np.argpartition(-alike, leading - 1, axis=1)[:, :leading]
    near.sort(axis=1)
    if leading < 2:
        return near
    return np.stack([near[:, a] * len(pivots) + near[:, b] for a, b in combinations(range(leading), 2)], axis=1)


def verified_links(pack: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links found in one pack of lists: per vector their number and the smallest id reached.

    Two vectors are compared where they stand in the same cell of the same
    list; a pair that shares several lists counts in the first of them only.
    """
    pack = pack.sort_values("rep", kind="stable")
    rep, copies = pack["rep"].to_numpy(np.int64), pack["copies"].to_numpy(np.int64)
    key = pack["key"].to_numpy()
    cell, tile, inside = pack["cell"].to_numpy(), pack["tile"].to_numpy(), pack["inside"].to_numpy()
    size = pack["size"].to_numpy()
    links, root = np.zeros(len(pack), np.int64), np.arange(len(pack))
    for length in np.unique(size):
        own = np.flatnonzero(size == length)
        unit, keys = unit_vectors(pack["vector"].iloc[own]), np.stack(pack["keys"].iloc[own].to_numpy())
        for first in range(0, len(own), 256):
            i, j = np.nonzero(unit[first : first + 256] @ unit[first:].T >= least)
            keys_i, keys_j = i + first, j + first
            i, j = own[keys_i], own[keys_j]
            fits = (i < j) & (key[i] == key[j]) & (cell[i] == cell[j]) & (inside[i] | (tile[i] != tile[j]))
            i, j, keys_i, keys_j = i[fits], j[fits], keys[keys_i[fits]], keys[keys_j[fits]]
            shared = np.full(len(i), np.iinfo(np.int64).max)
            for c in range(keys.shape[1]):
                same = (keys_i == keys_j[:, c, None]).any(axis=1)
                shared = np.where(same, np.minimum(shared, keys_j[:, c]), shared)
            i, j = i[shared == key[i]], j[shared == key[i]]
            links += np.bincount(i, copies[j], len(pack)).astype(np.int64)
            links += np.bincount(j, copies[i], len(pack)).astype(np.int64)
            join_roots(root, i, j)
    some = links > 0
    return pd.DataFrame({"rep": rep[some], "links": links[some], "root": rep[root[some]]})


def near_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = LEAST_COSINE,
    n_pivots: int | None = None,
    leading: int = LEADING,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Links and component of every vector: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``least_cosine``; ``component_id`` is the smallest id reachable by links,
    and ``kept`` marks the vectors that are the smallest of their component.
    ``n_pivots`` follows from the number of different vectors unless it is given.
    """
    spark = rows.sparkSession
    base = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    base = base.withColumn("vector", F.when(usable, F.col("vector")))
    copies = base.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    distinct = materialize(copies.withColumn("size", F.size("vector")), spark, "vectors")

    n_pivots = n_pivots or pivot_count(distinct.count())
    drawn = hashed_sample(distinct, "rep", DRAWN * n_pivots).select("vector", "size").toPandas()
    pivots = {int(n): choose_pivots(unit_vectors(part["vector"]), n_pivots) for n, part in drawn.groupby("size")}

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                # A length too rare to be drawn gets one list for all its vectors.
                own = pivots.get(int(size), np.ones((1, int(size))))
                yield part.assign(keys=list(list_keys(unit_vectors(part["vector"]), own, leading)))

    kind = distinct.schema["vector"].dataType.simpleString()
    described = distinct.mapInPandas(describe, f"vector {kind}, rep long, copies long, size int, keys array<long>")
    described = materialize(described, spark, "pivot-lists")
    lists = described.withColumn("key", F.explode("keys"))
    # A long list of n tiles becomes a triangle of cells; each cell compares two of its tiles.
    long_lists = lists.groupBy("key").count().filter(F.col("count") > tile_rows)
    long_lists = long_lists.select("key", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    tiled = lists.join(long_lists, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("tile", "other").cast("long"), F.greatest("tile", "other")
    cells = tiled.select(
        "vector", "rep", "copies", "size", "keys", "key", "tile",
        (low * F.col("tiles") + high).alias("cell"), (F.col("tile") == F.col("other")).alias("inside"),
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pack in whole_groups(frames, ["key", "cell"], PACK_ROWS):
            yield verified_links(pack, least_cosine)

    spread = cells.repartition("key", "cell").sortWithinPartitions("key", "cell")
    found = materialize(spread.mapInPandas(compare, "rep long, links long, root long"), spark, "vector-links")
    groups = connected_components(found.select("rep", "root"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    classes = classes.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    linked = base.join(classes, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return linked.withColumn("kept", F.col(id_col) == F.col("component_id"))
