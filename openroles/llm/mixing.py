"""Sampling a corpus to target shares of sources, languages and topics.

Documents are counted in cells of source, language and topic. Iterative
proportional fitting rakes the cells' token weights until each margin meets its
target shares without asking any cell for more than it has, and every document
is then drawn with the probability its cell calls for. Documents are read by DataFrame expressions only. The cells are shuffled,
not the documents.

Edge cases: a NULL category is a category of its own; a NULL or empty text has
no tokens and is drawn like the rest of its cell; repeated rows share one draw;
an empty table gives an empty result. Other columns pass through, whatever
their names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openroles.session import materialize

MARGINS = ("source", "lang", "topic")
SWEEPS = 6
#: Sweeps that fit the weights to what the cells hold, and halvings in the search for the share to keep.
FIT_SWEEPS = 300
KEEP_STEPS = 12
#: A margin's share may be off by so much.
SHARE_ERROR = 0.002


@dataclass(frozen=True)
class MixTargets:
    """What the sample should look like.

    ``shares`` gives wanted token shares by margin and value, such as
    ``{"lang": {"en": 0.5, "de": 0.3}}``; what they leave of 1 is split among
    the margin's other values. Values without a share are weighted by their
    present share to the power ``flatten``, which favours small categories.
    ``keep`` is the share of all tokens to draw; less is drawn where the corpus
    has too little of a category to meet the shares with so much.
    """

    shares: dict[str, dict[str, float]] = field(default_factory=dict)
    flatten: float = 0.7
    keep: float = 0.7


def text_form(text: Column) -> Column:
    """A topic for tables that have none: the form of the text."""
    return (
        F.when(F.instr(text, " | ") > 0, "table")
        .when(F.length(text) < 800, "note")
        .when(F.length(text) < 8000, "article")
        .otherwise("long form")
    )


def _sum(rows: DataFrame, column: str) -> float:
    return float(rows.agg(F.sum(column)).first()[0] or 0)


def _with_targets(cells: DataFrame, targets: MixTargets) -> DataFrame:
    """Adds each margin's target share to the cells, as ``want_<margin>``."""
    for margin in MARGINS:
        given = targets.shares.get(margin, {})
        listed = F.lit(None).cast("double")
        for value, share in given.items():
            listed = F.when(F.col(margin) == _category(F.lit(value)), F.lit(float(share))).otherwise(listed)
        held = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(targets.flatten)).alias("flat"))
        held = held.withColumn("listed", listed)
        rest = _sum(held.filter("listed IS NULL"), "flat") or 1.0
        left = max(0.0, 1 - sum(given.values()))
        want = F.coalesce("listed", F.col("flat") / rest * left)
        cells = cells.join(held.select(margin, want.alias(f"want_{margin}")), margin)
    return cells


def rake(cells: DataFrame, targets: MixTargets, sweeps: int = SWEEPS) -> DataFrame:
    """Adds ``weight`` to cells with ``tokens``, so that each margin's weights meet its targets.

    Every sweep scales the cells to one margin after the other.
    """
    spark = cells.sparkSession
    raked = materialize(_with_targets(cells, targets).withColumn("weight", F.col("tokens")), spark, "mix-cells")
    for sweep in range(1, sweeps + 1):
        for margin in MARGINS:
            held = F.sum("weight").over(Window.partitionBy(margin))
            scaled = F.when(held > 0, F.col("weight") * F.col(f"want_{margin}") / held).otherwise(0.0)
            raked = raked.withColumn("weight", scaled)
        if sweep % 3 == 0 or sweep == sweeps:
            raked = materialize(raked, spark, "mix-cells")
    return raked


def _fit(weight: np.ndarray, tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], budget: float):
    """Tokens to take of each cell, at most what it has, and the largest error of a share.

    All cells of a margin's value are scaled together until what they can give
    meets its share of ``budget``; so the others make up for full cells.
    """
    weight = weight * budget
    error = np.inf
    for _ in range(FIT_SWEEPS):
        for codes, want in margins:
            given = np.bincount(codes, np.minimum(weight, tokens), len(want))
            factor = np.divide(want * budget, given, out=np.ones(len(want)), where=given > 0)
            weight = np.minimum(weight * factor[codes], 1e9 * tokens)
        taken = np.minimum(weight, tokens)
        before, error = error, max(np.abs(np.bincount(c, taken, len(w)) / taken.sum() - w).max() for c, w in margins)
        error = max(error, abs(taken.sum() / budget - 1))
        if error < SHARE_ERROR / 4 or abs(before - error) < 1e-7:
            break
    return taken, error


def fit_to_tokens(raked: DataFrame, keep: float) -> tuple[DataFrame, float]:
    """Raked cells with weights that none of them is short of, and the share of all tokens they add up to.

    That share is ``keep``, or the largest below it with which every margin
    meets its targets. Where combinations of categories are missing, so that no
    share meets them, it is the largest that comes as close as a tiny sample.
    The cells, whose number depends on the categories and not on the documents,
    are fitted on the driver.
    """
    cells = raked.select(*MARGINS, "tokens", "weight", *[f"want_{m}" for m in MARGINS]).toPandas()
    cells = cells.sort_values(list(MARGINS), ignore_index=True)
    tokens, weight = cells["tokens"].to_numpy(float), cells["weight"].to_numpy(float)
    total = tokens.sum()
    if not total or not weight.sum():
        return raked, keep
    margins = []
    for margin in MARGINS:
        codes, values = pd.factorize(cells[margin])
        want = np.zeros(len(values))
        want[codes] = cells[f"want_{margin}"]
        want[np.bincount(codes, tokens) == 0] = 0
        margins.append((codes, want / want.sum()))
    weight = weight / weight.sum()
    allowed = _fit(weight, tokens, margins, 1e-6 * total)[1] + SHARE_ERROR
    low, high = 0.0, keep
    taken, error = _fit(weight, tokens, margins, keep * total)
    if error > allowed:
        for _ in range(KEEP_STEPS):
            middle = (low + high) / 2
            tried, error = _fit(weight, tokens, margins, middle * total)
            if error <= allowed:
                low, taken = middle, tried
            else:
                high = middle
    cells["weight"] = taken
    fitted = raked.sparkSession.createDataFrame(cells, raked.select(*cells.columns).schema)
    return fitted, float(taken.sum() / total)


def draw_probabilities(raked: DataFrame, keep: float) -> DataFrame:
    """Adds ``probability`` to raked cells, so that the expected tokens are ``keep`` of all.

    A cell that would need more than all its tokens is taken whole, and the
    others make up for it in their proportions.
    """
    scale, full = 0.0, F.lit(False)
    budget = keep * _sum(raked, "tokens")
    while True:
        parts = raked.agg(
            F.sum(F.when(full, F.col("tokens")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        taken, open_weight = (float(x or 0) for x in parts)
        before, scale = scale, (budget - taken) / open_weight if open_weight > 0 else scale
        full = F.col("weight") * scale >= F.col("tokens")
        if scale <= before * (1 + 1e-9):
            break
    ratio = F.when(F.col("tokens") > 0, F.col("weight") * scale / F.col("tokens")).otherwise(F.lit(keep))
    return raked.withColumn("probability", F.least(F.lit(1.0), ratio))


def _category(column: Column) -> Column:
    """A key that tells NULL from every value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("NULL"))


def sample_mix(
    docs: DataFrame,
    targets: MixTargets = MixTargets(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The drawn documents: ``doc`` (a struct of all input columns), ``topic`` and ``probability``.

    Whether a document is drawn depends on its id, the seed and its cell's
    probability only, so a repeated run draws the same documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    topic = text_form(text) if topic is None else topic
    keys = [_category(c).alias(m) for m, c in zip(MARGINS, (F.col(source_col), F.col(lang_col), topic), strict=True)]
    tokens = F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("double")
    cells = docs.select(*keys, tokens.alias("tokens")).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    cells = materialize(cells, docs.sparkSession, "mix-cells")
    fitted, keep = fit_to_tokens(rake(cells, targets), targets.keep)
    chosen = draw_probabilities(fitted, keep).select(*MARGINS, "probability")
    luck = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("doc"), luck.alias("luck"), *keys)
    drawn = rows.join(chosen, list(MARGINS)).filter(F.col("luck") < F.col("probability"))
    return drawn.select("doc", F.substring("topic", 2, 100).alias("topic"), "probability")
