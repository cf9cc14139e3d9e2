"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read the bytes of a text, one from each side. Their
states label every position with language probabilities, and the mean over a
text's letters gives the document's language. The network is trained here, in
numpy, by backpropagation through time on labelled documents.

Edge cases: a text that is NULL or has no letter gets ``und`` with score 0, and
so does every text when nothing can be learned. Very long texts are read
whole, in windows. Only the id and text columns of the documents are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.llm.batches import annotate, hashed_sample, score_texts

#: At most this many documents are learned from, chosen by a hash of their text.
TRAIN_ROWS = 3_000
#: Characters of a training document sent to the driver, in so many pieces from all over
#: the text; scoring reads whole texts.
TRAIN_CHARS = 2_000
TRAIN_PIECES = 10
UNITS = 12
WINDOW = 64
STEPS = 350
BATCH = 192
RATE = 0.01
UNKNOWN = "und"

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class ByteNetwork:
    """Parameters of both directions, stacked on the first axis."""

    languages: list[str]
    inputs: np.ndarray  # 2 x 256 x 3 units: what each byte adds to the gates
    hidden: np.ndarray  # 2 x units x 3 units
    out: np.ndarray  # 2 x units x languages
    bias: np.ndarray

    def run(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States at every position: 2 x time x windows x units, both in text order."""
        n, length = windows.shape
        units = self.hidden.shape[1]
        # Each gate has arrays of its own, without gaps, which numpy works through fastest. The
        # logistic function of x is 0.5 + 0.5 * tanh(x / 2); its halves are taken of the weights.
        halves = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        inputs = self.inputs.reshape(-1, 3, units).transpose(1, 0, 2) * halves
        hidden = self.hidden.reshape(2, units, 3, units).transpose(2, 0, 1, 3) * halves[..., None]
        inputs, hidden = np.ascontiguousarray(inputs), np.ascontiguousarray(hidden)
        both = np.stack([windows.T, windows.T[::-1]], axis=1) + np.array([[0], [256]])
        state = np.zeros((2, n, units), np.float32)
        states = np.empty((2, length, n, units), np.float32)
        trace = []
        for t in range(length):
            x = inputs.take(both[t], axis=1)
            h = state @ hidden
            gates = x[:2]
            gates += h[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates
            new = x[2]
            new += reset * h[2]
            np.tanh(new, out=new)
            if keep:
                trace.append((state, update, reset, new, h[2]))
            state = state - new
            state *= update
            state += new
            states[0, t], states[1, length - 1 - t] = state[0], state[1]
        return states, trace

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at every position: time x windows x languages."""
        units = self.hidden.shape[1]
        logits = states[0].reshape(-1, units) @ self.out[0] + states[1].reshape(-1, units) @ self.out[1] + self.bias
        found = np.ascontiguousarray(logits.T)  # one row for each language
        found -= found.max(axis=0)
        np.exp(found, out=found)
        found /= found.sum(axis=0)
        return np.moveaxis(found.reshape(-1, *states.shape[1:3]), 0, -1)

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities over the letters of every text."""
        data = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
        counts = [-(-len(d) // WINDOW) for d in data]
        windows = np.frombuffer(b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts, strict=True)), np.uint8)
        windows = windows.reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for first in range(0, len(windows), 512):
            part, rows = windows[first : first + 512], owner[first : first + 512]
            mask = _LETTER[part.T]
            found = (self.probabilities(self.run(part)[0]) * mask[..., None]).sum(axis=0)
            np.add.at(total, rows, found)
            np.add.at(letters, rows, mask.sum(axis=0))
        return total / np.maximum(letters, 1)[:, None]


def fit_network(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 7) -> ByteNetwork:
    """Trains on random windows of the texts, with all languages equally often."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    scale = 1 / np.sqrt(UNITS)
    net = ByteNetwork(
        names,
        random.normal(0, 0.3, (2, 256, 3 * UNITS)).astype(np.float32),
        random.normal(0, scale, (2, UNITS, 3 * UNITS)).astype(np.float32),
        random.normal(0, scale, (2, UNITS, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    data = [t.lower().encode("utf-8", "surrogatepass").ljust(WINDOW, b"\0") for t in texts]
    by_name = [[d for d, n in zip(data, languages, strict=True) if n == name] for name in names]
    weights = [net.inputs, net.hidden, net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps * (len(names) > 1) + 1):
        label = random.integers(0, len(names), BATCH)
        windows = np.empty((BATCH, WINDOW), np.uint8)
        for i, k in enumerate(label):
            d = by_name[k][random.integers(len(by_name[k]))]
            at = random.integers(len(d) - WINDOW + 1)
            windows[i] = np.frombuffer(d, np.uint8, WINDOW, at)
        rate = RATE * (1 - 0.9 * step / steps)
        for w, g, m, v in zip(weights, gradients(net, windows, label), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def gradients(net: ByteNetwork, windows: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all letters, by backpropagation through time."""
    n, length = windows.shape
    units = net.hidden.shape[1]
    states, trace = net.run(windows, keep=True)
    error = np.ascontiguousarray(net.probabilities(states))
    error[:, np.arange(n), label] -= 1
    mask = _LETTER[windows.T]
    error *= (mask / max(1, mask.sum()))[..., None].astype(np.float32)
    flat = error.reshape(-1, error.shape[-1])
    d_out = np.stack([states[k].reshape(-1, units).T @ flat for k in (0, 1)])
    d_states = np.stack([error @ net.out[0].T, (error @ net.out[1].T)[::-1]])  # in reading order
    both = np.stack([windows.T, windows.T[::-1]])
    d_inputs, d_hidden = np.zeros_like(net.inputs), np.zeros_like(net.hidden)
    d_gates = np.empty((2, length, n, 3 * units), np.float32)
    back = np.zeros((2, n, units), np.float32)
    turned = net.hidden.transpose(0, 2, 1)
    for t in range(length - 1, -1, -1):
        state, update, reset, new, inner = trace[t]
        back = back + d_states[:, t]
        d_update = back * (state - new) * update * (1 - update)
        d_new = back * (1 - update) * (1 - new * new)
        d_reset = d_new * inner * reset * (1 - reset)
        d_h = np.concatenate([d_update, d_reset, d_new * reset], axis=-1)
        d_gates[:, t] = np.concatenate([d_update, d_reset, d_new], axis=-1)
        d_hidden += state.transpose(0, 2, 1) @ d_h
        back = back * update + d_h @ turned
    for k in (0, 1):
        read = both[k].ravel()
        order = np.argsort(read, kind="stable")
        present, starts = np.unique(read[order], return_index=True)
        d_inputs[k][present] = np.add.reduceat(d_gates[k].reshape(-1, 3 * units)[order], starts)
    return [d_inputs, d_hidden, d_out, error.sum(axis=(0, 1))]


def spread_excerpt(text: Column, chars: int = TRAIN_CHARS, pieces: int = TRAIN_PIECES) -> Column:
    """Pieces of a long text, one from each equal stretch of it at a place chosen by a hash."""
    size = chars // pieces
    stretch = F.floor(F.length(text) / pieces).cast("int")
    cut = [
        F.substring(text, stretch * k + 1 + F.pmod(F.xxhash64(text, F.lit(k)), stretch - size + 1).cast("int"), F.lit(size))
        for k in range(pieces)
    ]
    return F.when(F.length(text) <= chars, text).otherwise(F.concat_ws(" ", *cut))


def train_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", train_rows: int = TRAIN_ROWS
) -> ByteNetwork:
    """A network fitted to the documents whose language is known.

    At most ``train_rows`` documents are used, those with the smallest hash of
    their text, and :data:`TRAIN_CHARS` characters of each, from all over the text.
    """
    # Texts that teach nothing must not take places in the sample.
    known = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    known = known.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    chosen = hashed_sample(known, "text", train_rows)
    rows = chosen.select(spread_excerpt(F.col("text")).alias("text"), "lang").collect()
    return fit_network([r["text"] for r in rows], [r["lang"] for r in rows])


def _scorer(net: ByteNetwork):
    def make():
        def score(texts: list[str]) -> dict:
            lang, best = [UNKNOWN] * len(texts), [0.0] * len(texts)
            rows = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
            if rows and net.languages:
                pooled = net.pool([texts[i] for i in rows])
                for i, p in zip(rows, pooled, strict=True):
                    k = int(p.argmax())
                    lang[i], best[i] = net.languages[k], min(1.0, float(p[k]))
            return {"lang_pred": lang, "score": best}

        return score

    return make


def identify_languages(docs: DataFrame, net: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and mean probability of every whole text: ``id_col``, ``lang_pred``, ``score``."""
    return score_texts(docs, id_col, text_col, "lang_pred string, score double", _scorer(net))


def keep_identified(docs: DataFrame, net: ByteNetwork, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language is recognised with probability ``least`` or more."""
    name = "language of " + " ".join(docs.columns)  # differs from every column
    found = annotate(docs, text_col, name, "lang_pred string, score double", _scorer(net))
    known = (F.col(f"`{name}`.lang_pred") != UNKNOWN) & (F.col(f"`{name}`.score") >= least)
    return found.filter(known).select(*[f"`{c}`" for c in docs.columns])
