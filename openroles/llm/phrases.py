"""Phrases whose words stand together more often than chance would have it.

Most words, pairs and triples are rare. They are first counted by a 32-bit hash, as
sorted numbers that Spark adds up in blocks; only those whose hash is frequent are
spelled out and counted exactly.

Word sequences are counted exactly in tasks of bounded memory. A task counts in
a shallow trie of the language and the first words, with hash tables below it; a
table that grows too large bursts into one per next word. When the trie is
full, its largest subtrees leave it as sorted runs. The runs are written to the
shared folder and merged by Spark in partitions by the first three words, so a
word or pair that is everywhere is still spread over tasks.

Longer phrases are counted only where all their triples are frequent. What is
frequent is kept as a bit map of fixed size: a chance hit in it costs some work
and never changes a count.

Edge cases: NULL counts as an empty text and a NULL language as
:data:`NO_LANGUAGE`; repeated rows count as often as they occur; texts are read
whole; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openroles.llm.batches import slices
from openroles.session import materialize

#: Characters that end a piece of text; phrases lie within one piece.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
LONGEST = 5
LEAST_COUNT = 100
TOP = 2_000
#: Entries after which a hash table bursts, and how many numbers (the language first) the trie branches by.
BURST_ENTRIES = 20_000
BRANCHING = 3
#: Numbers with a branch of their own, and branches that the others share.
OWN_BRANCHES = 500
SHARED_BRANCHES = 50
#: Runs are merged in partitions by so many first words.
PREFIX_WORDS = 3
#: Longest phrases that are sifted by their hash; longer ones are made of them.
SIFTED_WORDS = 3
#: Phrases in one sorted run.
RUN_ROWS = 200_000
#: Entries of a task's trie; beyond them its largest subtrees are written out.
TRIE_ENTRIES = 1_000_000
#: Bits of the map of frequent phrases (a power of two); 8 MB.
MAP_BITS = 1 << 26
SLICE_BYTES = 4_000_000
#: Hashes are added up in blocks of so many values (a power of two).
HASH_BLOCK = 1 << 20
#: Distinct hashes that a task holds before they leave it.
HELD_HASHES = 8_000_000

_GAP, _END = ord(" "), ord("\n")
_CUT = bytes(_END if chr(b) in PIECE_ENDS else _GAP if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_LANGUAGE = b"\0 "  # no word has a space
_ROTATED = 13


class _Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class _Node:
    __slots__ = ("counts", "children")

    def __init__(self, branching: bool = False):
        self.counts: Counter | None = None if branching else Counter()
        self.children: dict[int, _Node] | None = {} if branching else None


class CountingTrie:
    """Counts rows of equally many numbers (at most 32 bits each) in hash tables under a trie of their first numbers.

    Small numbers, which common words get, have branches of their own; larger ones share branches.
    """

    def __init__(self, burst_entries: int = BURST_ENTRIES, branching: int = BRANCHING):
        # Every trie branches by language and first word; only then do tables burst.
        self.root, self.entries = _Node(branching=True), 0
        self.burst_entries, self.branching = burst_entries, branching

    def _branch(self, number):
        """Where a number or an array of numbers belongs among the children of a node."""
        own, shared = OWN_BRANCHES, SHARED_BRANCHES
        if isinstance(number, np.ndarray):
            return np.where(number < own, number, own + number % shared).astype(np.uint16)
        return number if number < own else own + number % shared

    def add(self, rows: np.ndarray) -> None:
        """Counts every row of a table."""
        if len(rows):
            self._add(self.root, np.ascontiguousarray(rows, ">u4"), 0)

    def _add(self, node: _Node, rows: np.ndarray, depth: int) -> None:
        if node.children is None:
            before = len(node.counts)
            node.counts.update(rows.view(f"V{4 * rows.shape[1]}").ravel().tolist())
            self.entries += len(node.counts) - before
            if len(node.counts) > self.burst_entries and depth < min(self.branching, rows.shape[1]):
                self._burst(node, depth)
            return
        branch = self._branch(rows[:, depth].astype(np.uint32))
        order = np.argsort(branch, kind="stable")
        rows, branch = rows[order], branch[order]
        starts = np.flatnonzero(np.r_[True, branch[1:] != branch[:-1]]).tolist()
        for number, a, b in zip(branch[starts].tolist(), starts, [*starts[1:], len(rows)], strict=True):
            child = node.children.get(number)
            if child is None:
                child = node.children[number] = _Node(branching=depth == 0)
            self._add(child, rows[a:b], depth + 1)

    def _burst(self, node: _Node, depth: int) -> None:
        node.children = {}
        for key, n in node.counts.items():
            number = self._branch(int.from_bytes(key[4 * depth : 4 * depth + 4]))
            child = node.children.get(number)
            if child is None:
                child = node.children[number] = _Node()
            child.counts[key] = n
        node.counts = None

    def take(self, least: int) -> Iterator[Counter]:
        """Removes the largest subtrees until at least ``least`` entries are gone."""
        leaves = []
        waiting = [(None, 0, self.root)]
        while waiting:
            above, number, node = waiting.pop()
            if node.children is None:
                leaves.append((len(node.counts), above, number, node))
            else:
                waiting += [(node, k, child) for k, child in node.children.items()]
        leaves.sort(key=lambda leaf: leaf[0], reverse=True)
        for size, above, number, node in leaves:
            if least <= 0:
                return
            del above.children[number]
            least -= size
            self.entries -= size
            yield node.counts


def _rotate(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes if not bits else (hashes << np.uint64(bits)) | (hashes >> np.uint64(64 - bits))


def _sum_equal(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and the sum of ``n`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.add.reduceat(n[order], starts) if len(keys) else n


class _Tally:
    """Counts numbers in sorted arrays."""

    def __init__(self, kind: type):
        self.keys, self.n = np.zeros(0, kind), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys.astype(self.keys.dtype))
        if sum(map(len, self.waiting)) > max(HELD_HASHES // 2, len(self.keys)):
            self.settle()

    def settle(self) -> None:
        """Counts what was added since the last time."""
        if self.waiting:
            found, n = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.waiting = []
            self.keys, self.n = _sum_equal(np.r_[self.keys, found], np.r_[self.n, n]) if len(self.keys) else (found, n)


class _Words:
    """The words of some texts, and hashes of the phrases they form.

    ``distinct`` has the different words and languages; ``ids`` and ``own`` tell where in
    it each word and its language stand. ``joined`` tells which words have the next one in
    the same piece.
    """

    def __init__(self, langs: list[bytes], texts: list[bytes]):
        codes = np.frombuffer(b"\n".join([*texts, b""]).translate(_CUT), np.uint8)
        ends = codes == _END
        letter = ~(ends | (codes == _GAP))
        starts = np.flatnonzero(letter & np.r_[True, ~letter[:-1]][: len(codes)])
        stops = np.flatnonzero(~letter & np.r_[False, letter[:-1]][: len(codes)])
        # Arrow finds the distinct words; only these are hashed and looked up one by one.
        offsets = np.r_[0, np.cumsum(stops - starts)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes[letter])]
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        self.distinct = coded.dictionary.to_pylist()
        self.ids = coded.indices.to_numpy()
        self.joined = np.ones(len(starts) + 1, bool)
        self.joined[np.searchsorted(starts, np.flatnonzero(ends))] = False
        self.joined = self.joined[1:]
        # Languages stand behind the words; a prefix keeps them apart.
        places = {lang: len(self.distinct) + k for k, lang in enumerate(dict.fromkeys(langs))}
        self.distinct += [_LANGUAGE + lang for lang in places]
        self.langs = np.array([places[lang] for lang in langs], np.int32)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.lengths = np.diff(np.searchsorted(starts, begins))
        self.own = np.repeat(self.langs, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        import xxhash

        return np.array([xxhash.xxh64_intdigest(w.removeprefix(_LANGUAGE), 42) for w in self.distinct], np.uint64)

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each position on lie in one piece."""
        last = max(0, len(self.ids) - size + 1)
        found = np.ones(last, bool)
        for k in range(size - 1):
            found &= self.joined[k : k + last]
        return found

    def mixed(self, size: int) -> np.ndarray:
        """Hash of the language and the ``size`` words from each position on."""
        hashes, last = self.hashes[self.ids], max(0, len(self.ids) - size + 1)
        mixed = self.hashes[self.own[:last]]
        for k in range(size):
            mixed ^= _rotate(hashes[k : k + last], _ROTATED * (k + 1))
        return mixed


class _PhraseCounter:
    """Counts the phrases of a task's texts; ``known`` maps the frequent phrases of ``known_size`` and fewer words."""

    def __init__(self, sizes: tuple[int, ...], known: np.ndarray | None, known_size: int, trie_entries: int, map_bits: int):
        self.sizes, self.known, self.known_size = sizes, known, known_size
        self.trie_entries, self.map_bits = trie_entries, map_bits
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.tries = {length: CountingTrie() for length in self.sizes if length > 1}
        self.single = _Tally(np.uint64)
        self.totals: Counter[int] = Counter()

    def _frequent(self, words: _Words, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start that the map has."""
        slots = words.mixed(size) & np.uint64(self.map_bits - 1)
        return (self.known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def _starts(self, words: _Words) -> dict[int, np.ndarray]:
        """Where the phrases to count start, by their length."""
        found, parts = {}, {}
        if self.known is not None:
            # The map has chance hits; few of them are left where all shorter parts have to be in it too.
            for size in range(1, min(max(self.sizes), self.known_size) + 1):
                parts[size] = self._frequent(words, size)
                if size > 1:
                    parts[size] &= parts[size - 1][: len(parts[size])] & parts[size - 1][1 : len(parts[size]) + 1]
        for length in self.sizes:
            start = words.whole(length)
            if self.known is not None:
                # A phrase needs all its parts of the known size.
                size = min(length, self.known_size)
                for k in range(length - size + 1):
                    start &= parts[size][k : k + len(start)]
            found[length] = np.flatnonzero(start)
        return found

    def _numbered(self, words: _Words, starts: dict[int, np.ndarray]) -> np.ndarray:
        """The number of each distinct word that is counted; others get none, since new rare words never end."""
        used = np.zeros(len(words.distinct), bool)
        used[words.langs] = True
        for length, at in starts.items():
            for k in range(length):
                used[words.ids[at + k]] = True
        numbers = np.zeros(len(used), np.uint32)
        numbers[used] = [self.numbers[words.distinct[place]] for place in np.flatnonzero(used).tolist()]
        return numbers

    def add(self, langs: list[bytes], texts: list[bytes]) -> None:
        words = _Words(langs, texts)
        starts = self._starts(words)
        numbers = self._numbered(words, starts)
        ids, own = numbers[words.ids], numbers[words.own]
        for length, at in starts.items():
            if length == 1:
                self.single.add(own[at].astype(np.uint64) << np.uint64(32) | ids[at])
                for lang, n in zip(numbers[words.langs].tolist(), words.lengths.tolist(), strict=True):
                    self.totals[lang] += n
                continue
            rows = np.empty((len(at), length + 1), np.uint32)
            rows[:, 0] = own[at]
            for k in range(length):
                rows[:, k + 1] = ids[at + k]
            self.tries[length].add(rows)

    def runs(self, end: bool = False) -> Iterator[pa.RecordBatch]:
        """Sorted runs that have to leave memory, or all of them at the end."""
        entries = sum(trie.entries for trie in self.tries.values())
        whole = end or len(self.numbers) > self.trie_entries
        if not whole and entries <= self.trie_entries:
            return
        words = pa.array(list(self.numbers), pa.binary())
        rank = np.empty(len(words), np.int32)
        rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words), dtype=np.int32)
        for length, trie in self.tries.items():
            taken = list(trie.take(trie.entries if whole else trie.entries // 2))
            rows = np.frombuffer(b"".join([b"".join(counts) for counts in taken]), ">u4").reshape(-1, length + 1)
            n = np.fromiter((n for counts in taken for n in counts.values()), np.int64, len(rows))
            yield from self._sorted_runs(words, rank, rows.astype(np.int64), n)
        if whole:
            self.single.settle()
            rows = np.stack([self.single.keys >> np.uint64(32), self.single.keys & np.uint64(0xFFFFFFFF)], axis=1)
            yield from self._sorted_runs(words, rank, rows.astype(np.int64), self.single.n)
            if self.totals:
                langs = words.take(pa.array(list(self.totals))).to_pylist()
                totals = {"lang": [w.removeprefix(_LANGUAGE).decode("utf-8", "replace") for w in langs], "phrase": [""] * len(langs)}
                yield pa.RecordBatch.from_pydict({**totals, "n": list(self.totals.values())})
            self._forget()

    def _sorted_runs(self, words: pa.Array, rank: np.ndarray, rows: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort(rank[rows.T[::-1]])
        for at in range(0, len(order), RUN_ROWS):
            yield self._run(words, rows[order[at : at + RUN_ROWS]], n[order[at : at + RUN_ROWS]])

    @staticmethod
    def _run(words: pa.Array, rows: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        lang, *spelled = (words.take(pa.array(column)) for column in rows.T)
        phrase = pc.binary_join_element_wise(*spelled, b" ")
        columns = [pc.binary_replace_slice(lang, 0, 2, b"").cast(pa.string(), safe=False), phrase.cast(pa.string(), safe=False), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[bytes]]]:
    for batch in batches:
        for part in slices(batch, 1, SLICE_BYTES):
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def frequent_hashes(texts: DataFrame, sizes: tuple[int, ...], least: int, held_hashes: int = HELD_HASHES) -> DataFrame:
    """The 32-bit hashes, as ``slot``, that phrases of so many words have ``least`` times or more in all."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Tally(np.uint32)
        for langs, parts in _read_texts(batches):
            words = _Words(langs, parts)
            for size in sizes:
                found.add(words.mixed(size)[words.whole(size)] & np.uint64(0xFFFFFFFF))
            if len(found.keys) > held_hashes:
                yield from blocks(found)
                found = _Tally(np.uint32)
        yield from blocks(found)

    def blocks(found: _Tally) -> Iterator[pa.RecordBatch]:
        found.settle()
        block = found.keys // HASH_BLOCK
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]][: len(block)])
        cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(block)], strict=False))
        for at in range(0, len(cuts), 256):
            some = cuts[at : at + 256]
            columns = [block[[a for a, _ in some]].astype(np.int32)]
            columns += [[values[a:b].tobytes() for a, b in some] for values in (found.keys, found.n)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "hashes", "n"])

    def add_up(block: pa.Table) -> pa.Table:
        hashes, n = (b"".join(block[name].to_pylist()) for name in ("hashes", "n"))
        hashes, n = _sum_equal(np.frombuffer(hashes, np.uint32), np.frombuffer(n, np.int64))
        return pa.table({"slot": hashes[n >= least].astype(np.int64)})

    rows = texts.select(F.col("lang").cast("binary"), F.col("text").cast("binary"))
    counted = rows.mapInArrow(tally, "block int, hashes binary, n binary")
    return counted.groupBy("block").applyInArrow(add_up, "slot long")


def count_phrases(
    texts: DataFrame,
    sizes: tuple[int, ...],
    least: int,
    known: np.ndarray | None = None,
    known_size: int = 0,
    trie_entries: int = TRIE_ENTRIES,
    map_bits: int = MAP_BITS,
) -> DataFrame:
    """How often each phrase of so many words occurs: ``lang``, ``phrase``, ``n``, from ``least`` on.

    ``texts`` has ``lang`` and ``text``. Size 1 also gives an empty phrase with
    the number of all words, however small. With ``known``, a bit map of the frequent
    phrases of ``known_size`` words, only phrases made of them are counted; of shorter
    phrases, only those that the map has too.
    """
    spark = texts.sparkSession
    held = None if known is None else spark.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _PhraseCounter(sizes, held and held.value, known_size, trie_entries, map_bits)
        for langs, parts in _read_texts(batches):
            counter.add(langs, parts)
            yield from counter.runs()
        yield from counter.runs(end=True)

    rows = texts.select(F.col("lang").cast("binary"), F.col("text").cast("binary"))
    # Each task writes nearly every frequent phrase. With one task per core, there are no more of them in larger inputs.
    rows = rows.coalesce(spark.sparkContext.defaultParallelism)
    runs = materialize(rows.mapInArrow(count, "lang string, phrase string, n long"), spark, "phrase-runs")
    prefix = F.substring_index("phrase", " ", PREFIX_WORDS)
    merged = runs.repartition("lang", prefix).groupBy("lang", prefix.alias("prefix"), "phrase").agg(F.sum("n").alias("n"))
    return merged.filter((F.col("n") >= least) | (F.col("phrase") == "")).drop("prefix")


def bit_map(hashes: DataFrame, map_bits: int = MAP_BITS) -> np.ndarray:
    """Bit map with one bit for each ``slot``, by its lowest bits."""
    chosen = hashes.select(F.col("slot").bitwiseAND(map_bits - 1).alias("slot"))
    block = chosen.groupBy(F.shiftright("slot", 15).alias("block")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(32_767)).alias("bits")
    )
    found = np.zeros(max(map_bits // 8, 4_096), np.uint8)
    for row in block.toLocalIterator():
        found[row.block * 4_096 : row.block * 4_096 + 4_096] = np.frombuffer(row.bits, np.uint8)
    return found


def frequent_phrases(
    texts: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, trie_entries: int = TRIE_ENTRIES, map_bits: int = MAP_BITS
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's words."""
    size = min(longest, SIFTED_WORDS)
    known = bit_map(frequent_hashes(texts, tuple(range(1, size + 1)), least), map_bits)
    counted = count_phrases(texts, tuple(range(1, longest + 1)), least, known, size, trie_entries, map_bits)
    found = materialize(counted, texts.sparkSession, "phrases")
    return found.filter("phrase <> ''"), found.filter("phrase = ''").select("lang", F.col("n").alias("all"))


def exact_score(a: Column, n: Column, first: Column, rest: Column) -> Column:
    """1000 a n / (first rest), rounded down; products are decimals, since they may pass 64 bits."""
    a, n, first, rest = (c.cast("decimal(19,0)") for c in (a, n, first, rest))
    return F.call_function("div", a * n * 1000, first * rest)


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    top: int = TOP,
    absorbed_percent: int = 100,
    **limits,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times among ``n`` words is cut in two parts,
    which occur ``l`` and ``r`` times; its score is 1000 a n / (l r), rounded
    down, at the cut where that is lowest. Phrases of which a longer frequent
    one has at least ``absorbed_percent`` of the occurrences are left out.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts, totals = frequent_phrases(texts, longest, least, **limits)
    size = F.size("words")
    candidates = counts.select("lang", "phrase", "n", F.split("phrase", " ").alias("words")).filter(size >= 2)

    # Every shorter phrase inside a candidate, with the candidate's count.
    inner = candidates.filter(size >= 3).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"), "n")
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = candidates.join(longer, ["lang", "phrase"], "left")
    kept = kept.filter(F.coalesce(F.col("longer") * 100 < F.col("n") * absorbed_percent, F.lit(True)))

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("rest"),
    )
    part = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    other = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(part, ["lang", "first"]).join(other, ["lang", "rest"]).join(totals, "lang")
    score = exact_score(F.col("a"), F.col("all"), F.col("l"), F.col("r"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", "all").agg(lowest)

    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language is first cut to its best phrases in several tasks, then in one.
    tasks = best.withColumn("task", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "task"], ["lang"]):
        tasks = tasks.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return tasks.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score"
    )
