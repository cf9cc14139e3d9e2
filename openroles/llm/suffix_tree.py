"""Language-model scores from a probabilistic suffix tree.

The tree predicts the next byte of a text from the bytes before it. A context
is retained if it is frequent enough and its next-byte distribution diverges
from that of the next shorter context, so contexts have different lengths. A
text is scored by the distribution of the longest retained context at every
byte, smoothed by those of its shorter contexts. The tree grows with the training texts,
so no machine holds it whole: it is split by the newest bytes of its contexts, and
each part scores the byte runs that texts look up in it.

A unigram score over words stands beside it, and its word counts may not fit one
machine either. So texts are read in blocks of bounded size. Each block sends its
distinct byte runs and words, with their counts, to the slices of the tree and of the
word counts, and gets back bare lists of values in the order in which it sent them.

Texts are read as words, with A-Z in lower case, each followed by one space,
and an end symbol after the last word.

Edge cases: NULL counts as an empty text, which is just the end symbol; very
long texts are scored whole; repeated rows count as often as they occur;
without training texts every byte is equally likely. Only the id and text
columns are read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openroles.llm.batches import slices as text_slices
from openroles.session import materialize

#: Longest context in bytes; with the next byte it fills a 64-bit number.
DEPTH = 7
#: A context must occur so often in the training texts, whatever their size.
LEAST_COUNT = 20
#: Contexts up to this length are retained whenever they are frequent enough; every part of the tree reads them.
SHORT = 2
#: Mean divergence (in nats, weighted by the context's share) from the shorter context.
LEAST_DIVERGENCE = 0.02
END = 0
#: Words after which a block of texts is closed.
BLOCK_WORDS = 3_000_000
#: Text bytes that are counted or scored at once.
BUFFER = 1_000_000
#: Text bytes of the corpus for each slice of the tree and of the word counts.
SLICE_BYTES = 12_000_000
#: Distinct byte runs with their counts that are held before equal ones are added up.
HELD_GRAMS = 6_000_000


def text_words(text: str | None) -> list[bytes]:
    """White-space separated words with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def text_bytes(words: list[bytes]) -> bytes:
    """What the tree reads: every word with a space after it, then the end symbol.

    NUL marks the end, so a NUL inside a word is read as the control character after it.
    """
    return b" ".join([*words, b""]).replace(b"\0", b"\1") + b"\0"


def packed_contexts(data: np.ndarray, depth: int) -> np.ndarray:
    """At each byte, that byte and the ``depth`` before it in one number, the newest lowest.

    Bytes before the start of a text count as end symbols.
    """
    packed = data.astype(np.uint64)
    inside = np.ones(len(data), bool)
    for back in range(1, depth + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        # Nothing reaches across the end symbol of the text before.
        inside &= before != END
        packed |= np.where(inside, before, np.uint64(0)) << np.uint64(8 * back)
    return packed


def ordered_grams(data: np.ndarray) -> np.ndarray:
    """The context and the byte after it at each byte, in an order that keeps contexts with the same end together.

    The newest byte of the context is the highest, the byte after it the lowest.
    """
    padded = np.concatenate([np.zeros(DEPTH, np.uint8), data])
    runs = np.ndarray(len(data), "<u8", padded, strides=(1,))  # the eight bytes that end at each byte
    grams = (runs << np.uint64(8)) | (runs >> np.uint64(56))
    ends = np.flatnonzero(data == END)
    for after in range(1, DEPTH):
        # Nothing reaches across the end symbol of the text before.
        at = ends[ends + after < len(data)] + after
        older = np.uint64((1 << 8 * (8 - after)) - 256)
        grams[at] &= ~older
    return grams


def _count_contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []

    def merge() -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        order = np.argsort(rows["gram"].to_numpy(), kind="stable")
        gram, n = rows["gram"].to_numpy()[order], rows["n"].to_numpy()[order]
        starts = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
        return pd.DataFrame({"gram": gram[starts], "n": np.add.reduceat(n, starts)})

    buffer: list[bytes] = []
    size = 0

    def count() -> None:
        packed = packed_contexts(np.frombuffer(b"".join(buffer), np.uint8), DEPTH)
        gram, n = np.unique(packed.view(np.int64), return_counts=True)
        held.append(pd.DataFrame({"gram": gram, "n": n}))
        buffer.clear()

    for frame in frames:
        for text in frame["text"]:
            buffer.append(text_bytes(text_words(text)))
            size += len(buffer[-1])
            if size > BUFFER:
                count()
                size = 0
                if sum(map(len, held)) > 4_000_000:
                    held[:] = [merge()]
                    if len(held[0]) > 2_000_000:
                        yield held.pop()
    if buffer:
        count()
    if held:
        yield merge()


def train_tree(texts: DataFrame, text_col: str = "text") -> pd.DataFrame:
    """The retained contexts with their next-byte counts: ``size``, ``context``, ``next``, ``n``.

    This is the whole tree in memory, for small corpora; :func:`score_corpus`
    gives the same scores at any size. ``context`` holds the last ``size`` bytes, the newest lowest.
    """
    spark = texts.sparkSession
    grams = texts.select(F.col(text_col).alias("text")).mapInPandas(_count_contexts, "gram long, n long")
    grams = materialize(grams.groupBy("gram").agg(F.sum("n").alias("n")), spark, "contexts")
    # Every shorter context sums up the longer ones that end with it.
    levels = (
        grams.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))))
        .withColumn("context", F.expr("shiftrightunsigned(gram, 8) & (shiftleft(1L, 8 * size) - 1)"))
        .groupBy("size", "context", F.col("gram").bitwiseAND(255).alias("next"))
        .agg(F.sum("n").alias("n"))
    )
    # A context has at most 256 next bytes, so its window is small.
    frequent = levels.withColumn("all", F.sum("n").over(Window.partitionBy("size", "context")))
    table = frequent.filter((F.col("size") == 0) | (F.col("all") >= LEAST_COUNT)).drop("all").toPandas()
    return retain_contexts(table)


def needed_divergence(occurrences, total: int):
    """A rare context must diverge more to be worth a state."""
    return LEAST_DIVERGENCE * np.minimum(1.0, 1e-2 / np.sqrt(np.maximum(occurrences, 1) / max(total, 1)))


def retain_contexts(table: pd.DataFrame) -> pd.DataFrame:
    """Drops contexts that predict like the next shorter one, unless a longer one needs them."""
    if table.empty:
        return table
    table = table.assign(all=table.groupby(["size", "context"])["n"].transform("sum"))
    total = table.loc[table["size"] == 0, "n"].sum()
    shorter = table[["size", "context", "next", "n", "all"]].rename(columns={"n": "n0", "all": "all0", "context": "tail"})
    shorter["size"] += 1
    tails = np.array([(1 << 8 * max(0, size - 1)) - 1 for size in range(DEPTH + 1)])
    table["tail"] = table["context"] & tails[table["size"]]
    joined = table.merge(shorter, on=["size", "tail", "next"], how="left")
    p, q = joined["n"] / joined["all"], joined["n0"] / joined["all0"]
    joined["part"] = p * np.log(p / q)
    divergence = joined.groupby(["size", "context", "all"])["part"].sum().reset_index()
    # Nothing lies before the start of a text, so two end symbols are no context.
    short = (divergence["size"] < SHORT) | ((divergence["size"] == SHORT) & (divergence["context"] != 0))
    passed = divergence[short | (divergence["part"] >= needed_divergence(divergence["all"], total))]
    kept = set(zip(passed["size"], passed["context"], strict=True))
    for size, context in list(kept):
        while size > 0:
            size -= 1
            context &= (1 << 8 * size) - 1
            kept.add((size, context))
    chosen = [k in kept for k in zip(table["size"], table["context"], strict=True)]
    return table.loc[chosen, ["size", "context", "next", "n"]].reset_index(drop=True)


class SuffixTree:
    """The tree as arrays: children by the next older byte, and log10 probabilities by state and byte."""

    def __init__(self, table: pd.DataFrame):
        states = {(0, 0): 0}
        for key in sorted({(int(s), int(c)) for s, c in zip(table["size"], table["context"], strict=True)}):
            states.setdefault(key, len(states))
        # The last row is where a context has no longer one.
        self.none = len(states)
        self.child = np.full((len(states) + 1, 256), self.none, np.int32)
        for (size, context), state in states.items():
            if size:
                oldest = context >> 8 * (size - 1)
                self.child[states[size - 1, context & ((1 << 8 * (size - 1)) - 1)], oldest] = state
        counts = np.zeros((len(states), 256))
        state = [states[int(s), int(c)] for s, c in zip(table["size"], table["context"], strict=True)]
        counts[state, table["next"].to_numpy(np.int64)] = table["n"]
        sizes = np.array([size for size, _ in states])
        shorter = np.array([states[max(0, size - 1), c & ((1 << 8 * max(0, size - 1)) - 1)] for size, c in states])
        chance = np.empty(counts.shape, np.float32)
        for size in np.unique(sizes):
            own = sizes == size
            # A context lends the next shorter one as many counts as it has different next bytes.
            lent = np.maximum(1, np.count_nonzero(counts[own], axis=1))[:, None]
            before = chance[shorter[own]] if size else 1 / 256
            chance[own] = (counts[own] + lent * before) / (counts[own].sum(axis=1, keepdims=True) + lent)
        self.log10 = np.log10(chance).astype(np.float32)

    def score(self, data: np.ndarray) -> np.ndarray:
        """log10 probability of every byte after its longest retained context."""
        state = np.zeros(len(data), np.int32)
        at, live = np.zeros(len(data), np.int32), np.ones(len(data), bool)
        for back in range(1, DEPTH + 1):
            before = np.zeros(len(data), np.uint8)
            before[back:] = data[:-back]
            at = self.child[at, before]
            live &= at != self.none
            state = np.where(live, at, state)
            live &= before != END  # nothing lies before the start of a text
        return self.log10[state, data]

    def score_text(self, data: bytes) -> float:
        """log10 probability of a whole text, computed piece by piece."""
        read = np.frombuffer(data, np.uint8)
        pieces = ((max(0, a - DEPTH), a, a + BUFFER) for a in range(0, len(read), BUFFER))
        return float(sum(self.score(read[lo:hi])[at - lo :].sum(dtype=np.float64) for lo, at, hi in pieces))


def short_contexts(grams: np.ndarray, n: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Next-byte counts and probabilities after each context of :data:`SHORT` bytes.

    ``grams`` holds such contexts, the newest byte highest, and the byte after them.
    """
    context, following = grams >> 8, grams & 255
    newest = np.zeros((256, 256))
    np.add.at(newest, (context >> 8, following), n)

    def smooth(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        lent = max(1, np.count_nonzero(counts))
        return (counts + lent * shorter) / (counts.sum() + lent)

    every = smooth(newest.sum(axis=0), np.full(256, 1 / 256))
    after = [smooth(c, every) if c.sum() >= LEAST_COUNT else every for c in newest]
    found = {}
    order = np.argsort(context, kind="stable")
    values, starts = np.unique(context[order], return_index=True)
    for value, rows in zip(values.tolist(), np.split(order, starts[1:]), strict=bool(len(values))):
        counts = np.bincount(following[rows], n[rows], 256)
        shorter = after[value >> 8]
        found[value] = counts, smooth(counts, shorter) if value and counts.sum() >= LEAST_COUNT else shorter
    return found


def score_grams(grams: np.ndarray, trained: np.ndarray, share: np.ndarray, chance: np.ndarray, total: int) -> np.ndarray:
    """log10 probability of the last byte of every gram, by one slice of the tree.

    ``grams`` are distinct and sorted, with all that share their newest bytes; ``trained``
    says how often each occurs in the training texts. ``share`` and ``chance`` are the
    plain and the smoothed probability of the last byte after the short context of each gram.
    """
    following = (grams & np.uint64(255)).astype(np.int64)
    shorter = share
    levels = []
    for size in range(SHORT + 1, DEPTH + 1):
        context = grams >> np.uint64(8 * (8 - size))
        group = np.cumsum(np.r_[False, context[1:] != context[:-1]])
        pairs, first, place = np.unique(group * 256 + following, return_index=True, return_inverse=True)
        n = np.bincount(place, trained, len(pairs))
        of = pairs >> 8
        occurrences = np.bincount(of, n)
        if occurrences.max() < LEAST_COUNT:
            break
        share = n / np.maximum(1, occurrences[of])
        seen = n > 0
        part = share[seen] * np.log(share[seen] / shorter[first][seen])
        divergence = np.bincount(of[seen], part, len(occurrences))
        passed = (occurrences >= LEAST_COUNT) & (divergence >= needed_divergence(occurrences, total))
        lent = np.maximum(1, np.bincount(of[seen], minlength=len(occurrences)))
        levels.append((group, passed, n[place], occurrences[group], lent[group]))
        shorter = share[place]
    kept = np.zeros(len(grams), bool)
    states = []
    for group, passed, *_ in reversed(levels):
        # A longer context needs its shorter ones.
        kept = (np.bincount(group, kept | passed[group]) > 0)[group]
        states.append(kept)
    found = chance
    for (_, _, n, occurrences, lent), kept in zip(levels, reversed(states), strict=True):
        found = np.where(kept, (n + lent * found) / (occurrences + lent), found)
    return np.log10(found)


def pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte plane by byte plane, which suits sorted and small ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def rounded(scores: np.ndarray) -> np.ndarray:
    """Scores with 14 significant bits, so with a relative error below 1 / 16,000; they take half the space."""
    bits = scores.astype(np.float32).view(np.uint32)
    return ((bits + np.uint32(1 << 9)) & np.uint32(0xFFFFFC00)).view(np.float32)


def _first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """Which of the sorted values differ from the one before."""
    return np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)]


def _ranked(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct grams and the rank of each gram among them."""
    order = np.argsort(grams)
    grams = grams[order]
    new = _first_of_equal(grams)
    rank = np.empty(len(grams), np.int32)
    rank[order] = np.cumsum(new, dtype=np.int32) - 1
    return grams[new], rank


def _pieces(data: np.ndarray, size: int = BUFFER) -> Iterator[tuple[int, np.ndarray]]:
    """The grams of a block's bytes, a bounded number at once, with the place of the first."""
    for at in range(0, len(data), size):
        start = max(0, at - DEPTH)
        yield at, ordered_grams(data[start : at + size])[at - start :]


def _short_pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Like :func:`_pieces`, with contexts of :data:`SHORT` bytes only."""
    for at, grams in _pieces(data):
        yield at, ((grams >> np.uint64(8 * (8 - SHORT)) << np.uint64(8)) | (grams & np.uint64(255))).astype(np.uint32)


def _distinct(listed: list[np.ndarray]) -> np.ndarray:
    grams = np.concatenate(listed)
    grams.sort()
    return grams[_first_of_equal(grams)]


def _sum_equal(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams = _distinct([found for found, _ in counted])
    total = np.zeros(len(grams), np.int64)
    while counted:
        found, n = counted.pop()
        total[np.searchsorted(grams, found)] += n
    return grams, total


def _count_grams(pieces: Iterator[tuple[int, np.ndarray]], trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams of a block and how often training texts have them."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for at, grams in pieces:
        learned = trained[at : at + len(grams)]
        found, n = np.unique(grams[learned], return_counts=True)
        other = _distinct([grams[~learned]])
        # Small numbers take half the space.
        held += [(found, n.astype(np.uint32)), (other, np.zeros(len(other), np.uint32))]
        if sum(len(found) for found, _ in held[1:]) > HELD_GRAMS:
            held = [_sum_equal(held)]
    return _sum_equal(held)


def _word_array(words: bytes) -> pa.LargeBinaryArray:
    """The words of a text in which each has one space after it; the spaces stay with them."""
    ends = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")) + 1
    buffers = [None, pa.py_buffer(np.r_[0, ends]), pa.py_buffer(words)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), buffers)


def _joined(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words of a new array in a row, and where each word ends."""
    _, offsets, letters = words.buffers()
    ends = np.frombuffer(offsets, np.int64, len(words) + 1)[1:]
    return np.frombuffer(letters, np.uint8, ends[-1]), ends


class _Block:
    """The texts of a block: numbers of its distinct words, each text closed by that of the empty word.

    ``words`` holds the distinct words with a space after each.
    """

    def __init__(self, codes: np.ndarray, words: bytes, held_out: np.ndarray):
        self.codes, self.words = codes, words
        self.n_words = words.count(b" ")
        # Only the empty word begins with its space.
        self.end = 0 if words[:1] == b" " else words[: words.index(b"  ") + 1].count(b" ")
        ends = np.flatnonzero(codes == self.end)
        self.starts = np.r_[0, ends[:-1] + 1]
        self.lengths = np.diff(np.r_[self.starts, len(codes)])
        self.held_out = held_out

    def data(self) -> np.ndarray:
        """What the tree reads, as in :func:`text_bytes`, of all texts in a row."""
        letters, ends = _joined(_word_array(self.words.replace(b"\0", b"\1")).take(pa.array(self.codes)))
        data = letters.copy()
        data[ends[self.starts + self.lengths - 1] - 1] = END
        del letters, ends
        # Arrow keeps freed memory for itself, and counting byte runs needs it next.
        pa.default_memory_pool().release_unused()
        return data

    def trained_bytes(self, data: np.ndarray) -> np.ndarray:
        """Which bytes belong to training texts."""
        ends = np.flatnonzero(data == END)
        return np.repeat(~self.held_out, np.diff(np.r_[-1, ends]))

    def trained_words(self) -> np.ndarray:
        """How often training texts have each word."""
        learned = np.repeat(~self.held_out, self.lengths)
        return np.bincount(self.codes[learned], minlength=self.n_words)

    @classmethod
    def read(cls, row) -> _Block:
        return cls(unpack(row.codes, np.int32), zstandard.decompress(row.words), np.asarray(row.held_out, bool))


_BLOCKS = (
    "block long, size long, ids array<string>, held_out array<boolean>, codes binary, words binary, "
    "trained binary, short binary, short_n binary"
)


def _with_space(texts: pa.Array) -> pa.Array:
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(texts, nothing, space)


def _split_texts(texts: pa.Array) -> pa.ListArray:
    """The words of each text as in :func:`text_words`, with an empty word after the last."""
    # Trimmed first: pyarrow 23 lower-cases the wrong bytes of a slice that was cast.
    texts = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), "")))
    # The space after the last word leaves an empty one behind it.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), texts, _with_space(texts)))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Writes texts as numbers of their block's distinct words, one row for each block.

    The row also says how often training texts have each word and each short context with its next byte.
    """
    ids, outs, held, size = [], [], [], 0

    def row() -> pa.RecordBatch:
        coded = pa.concat_arrays(held).dictionary_encode()
        held.clear()
        words = _joined(_with_space(coded.dictionary))[0].tobytes()
        block = _Block(coded.indices.to_numpy(), words, np.array(outs, bool))
        data = block.data()
        short, n = _count_grams(_short_pieces(data), block.trained_bytes(data))
        values = (
            uuid.uuid4().int >> 65, len(data), ids, outs, pack(block.codes), zstandard.compress(words, 3),
            pack(block.trained_words()), pack(short.astype(np.int64)), pack(n),
        )
        return pa.RecordBatch.from_pydict({c.split()[0]: [v] for c, v in zip(_BLOCKS.split(", "), values, strict=True)})

    for batch in batches:
        for part in text_slices(batch, 1):
            held.append(_split_texts(part.column(1)).flatten())
            ids += part.column(0).to_pylist()
            outs += part.column(2).to_pylist()
            size += len(held[-1])
            if size > BLOCK_WORDS:
                yield row()
                ids, outs, size = [], [], 0
    if ids:
        yield row()


def _short_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for grams, counts in zip(frame["short"], frame["short_n"], strict=True):
            yield pd.DataFrame({"gram": unpack(grams, np.int64), "n": unpack(counts, np.int64)})


def _by_slice(of: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The order that sorts by slice, the slices that occur and the places of each."""
    # Numbers of two bytes are sorted in linear time.
    order = np.argsort(of.astype(np.min_scalar_type(of.max())), kind="stable")
    found, starts = np.unique(of[order], return_index=True)
    return order, found, np.split(order, starts[1:])


def _gram_slices(grams: np.ndarray, slices: int) -> np.ndarray:
    # Grams that agree in one byte more than the short contexts stay together.
    newest = grams >> np.uint64(8 * (7 - SHORT))
    return ((newest * np.uint64(2_654_435_761) >> np.uint64(8)) % np.uint64(slices)).astype(np.int64)


def _word_slices(words: bytes, slices: int) -> np.ndarray:
    listed = words.split(b" ")[:-1]
    return np.fromiter(map(zlib.crc32, listed), np.int64, len(listed)) % slices


def _send_grams(slices: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block = _Block.read(row)
                data = block.data()
                grams, n = _count_grams(_pieces(data, 2 * BUFFER), block.trained_bytes(data))
                _, found, places = _by_slice(_gram_slices(grams, slices))
                packed = [(row.block, s, pack(grams[p]), pack(n[p])) for s, p in zip(found, places, strict=True)]
                yield pd.DataFrame(packed, columns=["block", "slice", "items", "counts"])

    return run


def _send_words(slices: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, packed, trained in zip(frame["block"], frame["words"], frame["trained"], strict=True):
                joined, n = zstandard.decompress(packed), unpack(trained, np.int64)
                _, found, places = _by_slice(_word_slices(joined, slices))
                words = _word_array(joined)
                rows = [
                    (block, s, zstandard.compress(_joined(words.take(pa.array(p)))[0], 3), pack(n[p]))
                    for s, p in zip(found, places, strict=True)
                ]
                yield pd.DataFrame(rows, columns=["block", "slice", "items", "counts"])

    return run


def _score_slice(shared, total: int):
    """Scores the grams that blocks sent to one slice of the tree."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        listed = [unpack(g, np.uint64) for g in rows["items"]]
        grams, place = _ranked(np.concatenate(listed))
        trained = np.bincount(place, np.concatenate([unpack(c, np.int64) for c in rows["counts"]]), len(grams))
        contexts, of = np.unique(grams >> np.uint64(8 * (8 - SHORT)), return_inverse=True)
        known = [shared.value[c] for c in contexts.tolist()]
        following = (grams & np.uint64(255)).astype(np.int64)
        share = np.stack([counts / max(1, counts.sum()) for counts, _ in known])[of, following]
        chance = np.stack([smoothed for _, smoothed in known])[of, following]
        scores = rounded(score_grams(grams, trained, share, chance, total))
        cuts = np.cumsum([len(g) for g in listed])[:-1]
        values = [pack(v) for v in np.split(scores[place], cuts)]
        return pd.DataFrame({"of_block": rows["block"], "slice": rows["slice"], "scores": values})

    return run


def _count_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds up the words that blocks sent to one slice of the word counts."""
    listed = [_word_array(zstandard.decompress(w)) for w in rows["items"]]
    words = pa.concat_arrays(listed).dictionary_encode()
    place = words.indices.to_numpy()
    counts = np.bincount(place, np.concatenate([unpack(c, np.int64) for c in rows["counts"]])).astype(np.int64)
    cuts = np.cumsum([len(w) for w in listed])[:-1]
    values = [pack(v) for v in np.split(counts[place], cuts)]
    found = pd.DataFrame({"of_block": rows["block"], "slice": rows["slice"], "counts": values})
    # The slice's own sums stand in one of its rows.
    first = np.arange(len(found)) == 0
    return found.assign(total=first * counts.sum(), known=first * np.count_nonzero(counts))


def _sum_block(total: int, distinct: int, slices: int):
    """Scores of one block's texts from the values that came back for its words and grams."""

    def returned(found: pd.DataFrame, column: str, kind: type) -> np.ndarray:
        rows = found[found[column].notna()].sort_values("slice")
        return np.concatenate([unpack(v, kind) for v in rows[column]])

    def run(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = next(texts.itertuples())
        block = _Block.read(row)
        counts = np.zeros(block.n_words, np.int64)
        counts[_by_slice(_word_slices(block.words, slices))[0]] = returned(found, "counts", np.int64)
        value = np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1)))
        data = block.data()
        pieces = [_ranked(grams) for _, grams in _pieces(data)]
        grams = _distinct([g for g, _ in pieces])
        scores = np.zeros(len(grams), np.float32)
        scores[_by_slice(_gram_slices(grams, slices))[0]] = returned(found, "scores", np.float32)
        score, at, text = np.zeros(len(row.ids)), 0, 0
        for distinct_here, rank in pieces:
            ended = np.cumsum(data[at : at + len(rank)] == END)
            sums = np.bincount(np.r_[0, ended[:-1]], scores[np.searchsorted(grams, distinct_here)][rank])
            score[text : text + len(sums)] += sums
            at, text = at + len(rank), text + int(ended[-1])
        return pd.DataFrame({
            "id": row.ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat((counts > 0)[block.codes].astype(np.int64), block.starts),
            "base_score": np.add.reduceat(value[block.codes], block.starts),
            "score": score,
        })

    return run


def score_corpus(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every document; learns from those where ``held_out`` is false.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigram log10 probability) and ``score`` (the tree's log10
    probability of the text, exact to 1 part in 16,000).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    blocks = materialize(rows.mapInArrow(_read_blocks, _BLOCKS), spark, "text-blocks")
    short = blocks.select("short", "short_n").mapInPandas(_short_rows, "gram long, n long")
    # At most 256 next bytes after each pair of bytes.
    short = short.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    shared = spark.sparkContext.broadcast(short_contexts(short["gram"].to_numpy(np.int64), short["n"].to_numpy(np.int64)))
    slices = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // SLICE_BYTES
    sent = "block long, slice long, items binary, counts binary"
    words = blocks.select("block", "words", "trained").mapInPandas(_send_words(slices), sent).groupBy("slice")
    words = words.applyInPandas(_count_slice, "of_block long, slice long, counts binary, total long, known long")
    words = materialize(words, spark, "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    texts = blocks.select("block", "ids", "held_out", "codes", "words")
    grams = texts.drop("ids").mapInPandas(_send_grams(slices), sent).groupBy("slice")
    scores = grams.applyInPandas(_score_slice(shared, int(short["n"].sum())), "of_block long, slice long, scores binary")
    found = words.drop("total", "known").unionByName(scores, allowMissingColumns=True)
    scored = texts.groupBy("block").cogroup(found.groupBy("of_block")).applyInPandas(
        _sum_block(total, distinct, slices),
        "id string, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "held_out", "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
    )
