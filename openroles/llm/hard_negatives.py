"""Hard negatives for contrastive training, found by the threshold algorithm.

An anchor's positives are the rows of its label that score highest; a hard
negative of a positive is a high row of another label whose score lies within a
window set by the positive's score. Scores are inner products of integer
components, so they are exact and ties are real.

Rows are searched in blocks with one sorted list per dimension. A search walks down
all lists at once, from the end that the anchor's sign favours, and scores each
row it meets for the first time. No row further down can score more than the
threshold, the score of the list values reached; once that is below the last
score wanted in every window, the block is done. Anchors are packed as well, and
blocks meet packs in a grid of joins, so neither side is ever held whole.

Edge cases: rows with a NULL id, label or vector, or any NULL or non-finite
component take no part, nor do empty vectors; of rows with the same id, the one
with the smallest label and vector counts; vectors of different length are never
compared; components so large that a score might pass 2**53 raise an error.
Only the id, vector and label columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openroles.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Window of a negative's score, in percent of its positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Rows that are searched together, and anchors that are searched for together.
BLOCK_ROWS = 8_192
PACK_ANCHORS = 2_048
#: Entries of each list that a search reads before it first compares the threshold; then it reads as many again.
FIRST_DEPTH = 32
#: Tasks that share the comparisons of blocks and packs.
MOST_TASKS = 10_000

_LARGEST = 1 << 53


@dataclass(frozen=True)
class ScoreWindow:
    """Asks for the ``k`` best of the ``allowed`` rows whose score lies between ``low`` and ``high``."""

    allowed: np.ndarray
    k: int
    low: float = -np.inf
    high: float = np.inf


class Block:
    """Rows with one list per dimension, sorted by the value there."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values.astype(np.float64)
        self.lists = np.argsort(values, axis=0, kind="stable")
        self.largest = int(np.abs(values).max())

    def search(self, anchor: np.ndarray, windows: list[ScoreWindow], first_depth: int = FIRST_DEPTH):
        """Row numbers and scores of every window's best rows, best first, and how far the lists were read."""
        rows = len(self.ids)
        if self.largest * int(np.abs(anchor).max()) * len(anchor) >= _LARGEST:
            raise ValueError("components are too large for exact scores")
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        anchor = anchor.astype(np.float64)
        seen, scores = np.zeros(rows, bool), np.empty(rows)
        depth, step = 0, first_depth
        while True:
            until = min(rows, depth + step)
            new = seen.copy()
            # Lists are read from their high end where the anchor is positive, from their low end where it is negative.
            new[self.lists[rows - until : rows - depth, down]] = True
            new[self.lists[depth:until, up]] = True
            fresh = np.flatnonzero(new & ~seen)
            scores[fresh] = self.values[fresh] @ anchor
            seen, depth, step = new, until, until
            # No row that is still unseen can score more than this.
            threshold = self.values[self.lists[rows - until, down], down] @ anchor[down]
            threshold += self.values[self.lists[until - 1, up], up] @ anchor[up]
            found = [self._best(w, seen, scores, threshold) for w in windows]
            if depth == rows:
                # Dimensions where the anchor is zero have no say, and an anchor of zeros has read no list.
                scores[~seen] = 0
                found = [self._best(w, np.ones(rows, bool), scores, -np.inf) for w in windows]
                return [best for best, _ in found], depth
            if all(done for _, done in found):
                return [best for best, _ in found], depth

    def _best(self, window: ScoreWindow, seen: np.ndarray, scores: np.ndarray, threshold: float):
        at = np.flatnonzero(seen & window.allowed)
        at = at[(scores[at] >= window.low) & (scores[at] <= window.high)]
        least = window.low
        if len(at) >= window.k:
            least = max(least, np.partition(scores[at], len(at) - window.k)[len(at) - window.k])
            at = at[scores[at] >= least]
        at = at[np.lexsort((self.ids[at], -scores[at]))][: window.k]
        # Equal scores go to the smaller id, so the threshold must be below the last score, not equal.
        return (at, scores[at].astype(np.int64)), threshold < least


def _packed(rows: DataFrame, name: str, per: int, *more: str) -> tuple[DataFrame, int]:
    """The rows in packs of about ``per``: one row per pack and vector length, and the number of packs."""
    packs = max(1, -(-rows.count() // per))
    columns = ["id", "label", *more]
    grouped = rows.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int").alias(name))
    grouped = grouped.agg(F.collect_list(F.struct(*columns, "vector")).alias("rows"))
    values = F.flatten("rows.vector").alias(f"{name}_values")
    return grouped.select("size", name, *[F.col(f"rows.{c}").alias(f"{name}_{c}") for c in columns], values), packs


def _search_all(rows: DataFrame, anchors: DataFrame, windows_of, schema: str) -> DataFrame:
    """Every anchor's best rows in every block; ``windows_of`` makes the windows of an anchor."""
    extra = [c for c in anchors.columns if c not in rows.columns]
    blocks, n_blocks = _packed(rows, "block", BLOCK_ROWS)
    packs, n_packs = _packed(anchors, "pack", PACK_ANCHORS, *extra)
    keys, tasks = ["size", "block", "pack"], min(MOST_TASKS, n_blocks * n_packs)
    blocks = blocks.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(n_packs - 1)))).repartition(tasks, *keys)
    packs = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).repartition(tasks, *keys)
    names = [c.split()[0] for c in schema.split(", ")]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for cell in frame.itertuples():
                block = Block(np.asarray(cell.block_id), np.asarray(cell.block_values).reshape(-1, cell.size))
                labels, found = np.asarray(cell.block_label), []
                values = np.asarray(cell.pack_values).reshape(-1, cell.size)
                columns = [getattr(cell, f"pack_{c}") for c in ("id", "label", *extra)]
                for anchor, key, label, *more in zip(values, *columns, strict=True):
                    named = windows_of(block.ids, labels, key, label, *more)
                    best, _ = block.search(anchor, [w for _, w in named]) if named else ([], 0)
                    for (name, _), (at, scores) in zip(named, best, strict=True):
                        found += [(key, *name, i, s) for i, s in zip(block.ids[at].tolist(), scores.tolist(), strict=True)]
                yield pd.DataFrame(found, columns=names)

    # Spark would take the packs for small enough to broadcast, not knowing how often they are repeated.
    return blocks.join(packs.hint("merge"), keys).mapInPandas(search, schema)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """The hard negatives of every anchor and positive, best first.

    ``anchors`` is a condition on ``rows``. Components are multiplied by
    ``scale`` and rounded down. A negative's score is from ``least_percent`` to
    ``most_percent`` of its positive's; equal scores go to the smaller id.
    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.
    """
    spark, vector = rows.sparkSession, F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (F.size(vector) > 0)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    base = rows.filter(usable).select(
        F.col(id_col).alias("id"),
        F.struct(F.col(label_col).alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"),
    )
    base = base.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").withColumn("size", F.size("vector"))
    base = materialize(base, spark, "scaled-vectors")
    chosen, rows_only = base.filter("anchor").drop("anchor"), base.drop("anchor")
    kind = base.schema["id"].dataType.simpleString()

    def same_label(ids, labels, key, label):
        return [((), ScoreWindow((labels == label) & (ids != key), positives))]

    near = _search_all(rows_only, chosen, same_label, f"anchor_id {kind}, id {kind}, score long")
    near = _first(near, ["anchor_id"], positives).groupBy("anchor_id")
    near = near.agg(F.collect_list(F.struct("id", "score")).alias("near"))
    near = near.select(F.col("anchor_id").alias("id"), F.col("near.id").alias("near_id"), F.col("near.score").alias("near_score"))
    windowed = materialize(chosen.join(near, "id"), spark, "anchors")

    def other_label(ids, labels, key, label, near_ids, near_scores):
        allowed, found = labels != label, []
        for positive, score in zip(near_ids, near_scores, strict=True):
            low, high = -(-least_percent * int(score) // 100), most_percent * int(score) // 100
            if low <= high:
                found.append(((positive, int(score)), ScoreWindow(allowed, negatives, low, high)))
        return found

    schema = f"anchor_id {kind}, positive_id {kind}, positive_score long, id {kind}, score long"
    far = _first(_search_all(rows_only, windowed, other_label, schema), ["anchor_id", "positive_id"], negatives)
    return far.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
