"""Table-level cleaning of stored and extracted board rows.

Each function applies one of the text rules of ``functions.text`` to a
table. All are native expressions (no Python on executors); array and map
rules use Spark's higher-order functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.config import INCRUIT_DROPPED_LABELS, INCRUIT_LABELS, JOB_CATEGORIES, MISSING_TOKENS
from openroles.functions.text import is_blank, null_if_missing


# incruit detail labels that become stored columns (the page's own title,
# company, link, body and listing fields come from elsewhere).
INCRUIT_COLUMNS = {
    k: v for k, v in INCRUIT_LABELS.items()
    if k not in ("title", "company", "description_text", "url", "category", "deadline")
}
INCRUIT_DROPPED = INCRUIT_DROPPED_LABELS


def normalize_missing(
    table: DataFrame, columns: Sequence[str], fill: str | None = None, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Blank text and placeholders in ``columns`` become NULL, or ``fill`` when given."""
    out = table
    for c in columns:
        v = null_if_missing(c, tokens)
        out = out.withColumn(c, v if fill is None else F.coalesce(v, F.lit(fill)))
    return out


def attribute_map(labels: Column | str, values: Column | str, drop_blank: bool = True) -> Column:
    """Map from paired label and value arrays.

    Pairs stop at the shorter array. With ``drop_blank`` pairs whose value
    is blank are dropped. A repeated label keeps its last value.
    """
    lab = F.col(labels) if isinstance(labels, str) else labels
    val = F.col(values) if isinstance(values, str) else values
    n = F.least(F.size(lab), F.size(val))
    pairs = F.arrays_zip(F.slice(lab, 1, n).alias("k"), F.slice(val, 1, n).alias("v"))
    pairs = F.filter(pairs, lambda e: e["k"].isNotNull())
    if drop_blank:
        pairs = F.filter(pairs, lambda e: ~is_blank(e["v"]))
    last = F.filter(
        pairs,
        lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))),
                               lambda x: x["k"] == e["k"]),
    )
    empty = F.create_map().cast("map<string,string>")
    return F.when(F.size(last) > 0, F.map_from_entries(last)).otherwise(empty)


def widen_attributes(
    details: DataFrame,
    attrs: str,
    mapping: Mapping[str, str],
    drop: Sequence[str] = (),
    extra: str = "extra",
) -> DataFrame:
    """Turn map entries into fixed columns by ``mapping`` (label to column).

    Labels in ``drop`` are discarded; labels neither mapped nor dropped stay
    in the ``extra`` map.
    """
    m = F.col(attrs)
    out = details
    for label, column in mapping.items():
        out = out.withColumn(column, F.try_element_at(m, F.lit(label)))
    known = list(mapping) + list(drop)
    leftover = F.map_filter(m, lambda k, v: ~k.isin(known))
    return out.withColumn(extra, leftover)


def job_category_labels(spark) -> DataFrame:
    """The saramin category code table (code, label)."""
    return spark.createDataFrame(sorted(JOB_CATEGORIES.items()), "code int, label string")


def label_job_category(rows: DataFrame, code_col: str, labels: DataFrame, out_col: str = "job_cat") -> DataFrame:
    """Attach the label of each category code; unknown or NULL codes give ``Unknown``.

    The code table is fixed configuration (21 rows) and is broadcast.
    """
    dim = F.broadcast(labels.select(F.col("code").alias("_code"), F.col("label").alias("_label")))
    joined = rows.join(dim, rows[code_col] == dim["_code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_label"), F.lit("Unknown"))).drop("_code", "_label")
