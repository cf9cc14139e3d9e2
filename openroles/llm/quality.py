"""Document quality by gradient-boosted trees over text statistics.

Statistics of every whole text (lengths, character classes, repetition, stop
words) feed histogram gradient-boosted trees, trained here on labelled
documents. The fitted trees are flattened into arrays, so a batch of documents
moves through all of them level by level in numpy.

Edge cases: NULL counts as an empty text, which gets a score too; repeated
labelled rows count once each; without labels of both classes every document
scores the share of good labels (0.5 if there are none). Only the id and text
columns of the documents are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.llm.batches import annotate, hashed_sample, score_texts
from openroles.llm.rules import STOP_WORDS, SYMBOLS

#: At most this many labelled documents are learned from, chosen by a hash of their id.
TRAIN_ROWS = 20_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.15
PENALTY = 2.0
LEAST_ROWS = 5

_CLASSES = ("upper", "digit", "symbol", "shout", "stop", "blank", "line", "other", "high", "lower")
FEATURES = (
    "log_words", "word_bytes", "distinct_words", "same_as_previous", "stop_words", "duplicate_lines",
    *(f"{c}_per_word" for c in _CLASSES[:-1]),
)


def _class_of(byte: int) -> int:
    c = chr(byte)
    if byte >= 128:
        return 8
    if "A" <= c <= "Z":
        return 0
    if "0" <= c <= "9":
        return 1
    if "a" <= c <= "z":
        return 9
    return next((k for k, chars in ((2, SYMBOLS), (3, "!?"), (4, ".,;:"), (6, "\n"), (5, " \t\r\x0b\x0c")) if c in chars), 7)


_CLASS_TABLE = bytes(_class_of(b) for b in range(256))
_STOP = frozenset(w.encode() for w in STOP_WORDS)


def statistics(text: str) -> list[float]:
    """The :data:`FEATURES` of one whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.lower().split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(data.translate(_CLASS_TABLE), np.uint8), minlength=len(_CLASSES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        float(np.log1p(len(words))),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(_STOP.__contains__, words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        *(counts[: len(_CLASSES) - 1] / n).tolist(),
    ]


@dataclass(frozen=True)
class Trees:
    """Fitted trees as arrays: inner nodes of all trees in heap order, then their leaves."""

    prior: float
    feature: np.ndarray  # trees x (2 ** depth - 1)
    threshold: np.ndarray
    leaf: np.ndarray  # trees x 2 ** depth

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for every row."""
        total = np.full(len(rows), self.prior)
        if len(self.leaf):
            tree = np.arange(len(self.leaf))[None, :]
            at = np.zeros((len(rows), len(self.leaf)), np.int64)
            row = np.arange(len(rows))[:, None]
            for _ in range(int(np.log2(self.leaf.shape[1]))):
                above = rows[row, self.feature[tree, at]] > self.threshold[tree, at]
                at = 2 * at + 1 + above
            total = total + self.leaf[tree, at - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = TREES,
    depth: int = DEPTH,
    bins: int = BINS,
    rate: float = RATE,
) -> Trees:
    """Gradient boosting for the logistic loss over binned columns."""
    inner, n_features = 2**depth - 1, rows.shape[1] if rows.ndim == 2 else 0
    share = float(labels.mean()) if len(labels) else 0.5
    bounded = min(max(share, 1e-3), 1 - 1e-3)
    prior = float(np.log(bounded / (1 - bounded)))
    if share in (0.0, 1.0) or not len(labels):
        none = np.zeros((0, inner), np.int64)
        return Trees(prior, none, none.astype(float), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, margin = np.zeros((trees, inner + 1)), np.full(len(rows), prior)
    columns = np.arange(n_features)[None, :] * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, n_nodes = 2**level - 1, 2**level
            cell = ((at - first)[:, None] * (n_features * bins) + columns + binned).ravel()

            def sums(values: np.ndarray) -> np.ndarray:
                total = np.bincount(cell, np.repeat(values, n_features), n_nodes * n_features * bins)
                return total.reshape(n_nodes, n_features, bins).cumsum(axis=2)

            g, h, n = sums(gradient), sums(weight), sums(np.ones(len(rows)))
            g_all, h_all, n_all = g[:, :1, -1:], h[:, :1, -1:], n[:, :1, -1:]
            gain = g**2 / (h + PENALTY) + (g_all - g) ** 2 / (h_all - h + PENALTY) - g_all**2 / (h_all + PENALTY)
            gain[(n < LEAST_ROWS) | (n_all - n < LEAST_ROWS)] = 0
            best = gain.reshape(n_nodes, -1).argmax(axis=1)
            for node in range(n_nodes):
                f, b = divmod(int(best[node]), bins)
                if gain[node, f, b] > 1e-6 and b < len(edges[f]):
                    feature[t, first + node], threshold[t, first + node] = f, edges[f][b]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[t, at]] > threshold[t, at])
        at -= inner
        g, h = np.bincount(at, gradient, inner + 1), np.bincount(at, weight, inner + 1)
        leaf[t] = rate * g / (h + PENALTY)
        margin += leaf[t, at]
    return Trees(prior, feature, threshold, leaf)


def _statistics_scorer():
    return lambda texts: {"stats": [statistics(t) for t in texts]}


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    train_rows: int = TRAIN_ROWS,
) -> Trees:
    """Trees fitted to labelled documents (label 1 is good).

    At most ``train_rows`` labels are used, those with the smallest hash of
    their id, which bounds what is joined by broadcast and sent to the driver.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    usable = usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = hashed_sample(usable, "id", train_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = annotate(rows, "text", "found", "stats array<double>", _statistics_scorer)
    table = found.select("id", "label", "found.stats").toPandas().sort_values("id", kind="stable")
    if table.empty:
        return fit_trees(np.zeros((0, len(FEATURES))), np.zeros(0))
    return fit_trees(np.stack(table["stats"].to_numpy()), table["label"].to_numpy())


def _tree_scorer(trees: Trees):
    def make():
        def score(texts: list[str]) -> dict:
            return {"score": trees.predict(np.array([statistics(t) for t in texts]))}

        return score

    return make


def score_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of good quality for every document: ``id_col`` and ``score``."""
    return score_texts(docs, id_col, text_col, "score double", _tree_scorer(trees))


def keep_good(docs: DataFrame, trees: Trees, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score ``least`` or more."""
    name = "quality score of " + " ".join(docs.columns)  # differs from every column
    scored = annotate(docs, text_col, name, "score double", _tree_scorer(trees))
    return scored.filter(F.col(f"`{name}`.score") >= least).select(*[f"`{c}`" for c in docs.columns])
