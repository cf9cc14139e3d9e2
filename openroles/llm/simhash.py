"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint takes a majority vote over the hashes of a text's word shingles.
Fingerprints within the radius agree in at least one of ``radius + 1`` blocks
of their bits, so only those that share a block are compared. A comparison
keeps the fingerprints of a bucket as vertical bit planes: one word operation
per plane updates 64 distances held in carry-save counters, and what has
exceeded the radius is dropped half-way.

Edge cases: a text without words has the fingerprint zero and is linked like
any other; NULL counts as an empty text; repeated rows link with each other;
an empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.llm.batches import annotate, score_texts
from openroles.llm.components import connected_components, join_roots
from openroles.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Buckets above this size are split again by further bits, which loses no link.
BUCKET_ROWS = 20_000
#: Small buckets are compared together up to this many fingerprints.
PACK_ROWS = 2_048


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text."""
    import xxhash

    # On UTF-8 bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, last, 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last).view(">u8")[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: bit j of word w in row b is bit b of value 64 * w + j."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8").astype(np.uint64)


def close_lanes(values: np.ndarray, planes: np.ndarray, first: int, last: int, radius: int):
    """Pairs (query, other) within ``radius`` bits for the queries ``first`` to ``last``."""
    width = radius.bit_length()
    everything = np.uint64(0xFFFFFFFFFFFFFFFF)
    queries = values[first:last]
    n_words = planes.shape[1]
    rows, words = np.divmod(np.arange(len(queries) * n_words), n_words)
    # Counters start so that they overflow exactly when a distance exceeds the radius.
    spare = (1 << width) - 1 - radius
    counters = [np.full(len(rows), everything if spare >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(len(rows), np.uint64)
    for b in range(64):
        flip = np.where(queries >> np.uint64(b) & np.uint64(1), everything, np.uint64(0))
        if len(rows) == len(queries) * n_words:
            carry = (planes[b][None, :] ^ flip[:, None]).ravel()
        else:
            carry = planes[b][words] ^ flip[rows]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if b % 8 == 7 and b > 8:
            live = over != everything
            if live.mean() < 0.7:
                rows, words, over = rows[live], words[live], over[live]
                counters = [c[live] for c in counters]
                if not len(rows):
                    break
    lanes = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    entry, lane = np.nonzero(lanes)
    other = words[entry] * 64 + lane
    real = other < len(values)
    return rows[entry][real] + first, other[real]


def link_roots(values: np.ndarray, ids: np.ndarray, radius: int) -> np.ndarray:
    """For every fingerprint the smallest id it reaches by links inside this bucket."""
    order = np.argsort(ids, kind="stable")
    values = values[order]
    planes = bit_planes(values)
    root = np.arange(len(values))
    step = max(1, 65_536 // planes.shape[1])
    for first in range(0, len(values), step):
        query, other = close_lanes(values, planes, first, min(first + step, len(values)), radius)
        join_roots(root, query, other)
    found = np.empty(len(values), np.int64)
    found[order] = ids[order][root]
    return found


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _parts(mask: int, parts: int) -> list[int]:
    """The bits outside ``mask`` in ``parts`` blocks, each joined with ``mask``."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [round(i * len(free) / parts) for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in zip(cuts, cuts[1:], strict=False)]


def _keyed(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Each row once per next mask, with the bits of its fingerprint under that mask."""
    nexts = F.lit(None)
    for mask, parts in masks.items():
        nexts = F.when(F.col("mask") == _signed(mask), F.array(*[F.lit(_signed(p)) for p in parts])).otherwise(nexts)
    rows = rows.select("fp", "rep", F.explode(nexts.cast("array<bigint>")).alias("mask"))
    return rows.withColumn("bits", F.col("fp").bitwiseAND(F.col("mask")))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits: columns ``rep``, ``root``.

    ``prints`` has distinct fingerprints ``fp`` and an id ``rep`` for each. A
    bucket that is too large is split by the next bits of its members: two
    close fingerprints again agree in one of the blocks, so no link is lost.
    """
    masks = [0]
    rows = prints.select("fp", "rep", F.lit(0).cast("long").alias("mask"))
    ready = None
    for _ in range(3):
        level = {m: _parts(m, radius + 1) for m in masks}
        masks = [p for parts in level.values() for p in parts]
        rows = _keyed(rows, level)
        crowded = rows.groupBy("mask", "bits").count().filter(F.col("count") > bucket_rows).drop("count")
        crowded = materialize(crowded, prints.sparkSession, "crowded-buckets")
        if crowded.isEmpty():
            ready = rows if ready is None else ready.union(rows)
            break
        calm = rows.join(crowded, ["mask", "bits"], "left_anti").select(rows.columns)
        ready = calm if ready is None else ready.union(calm)
        rows = rows.join(crowded, ["mask", "bits"], "left_semi").select(rows.columns)
    else:
        ready = ready.union(rows)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pack in whole_groups(frames, ["mask", "bits"], PACK_ROWS):
            # Packed buckets repeat a fingerprint that came in by several blocks.
            pack = pack.drop_duplicates("rep")
            ids = pack["rep"].to_numpy(np.int64)
            root = link_roots(pack["fp"].to_numpy(np.int64).view(np.uint64), ids, radius)
            linked = root != ids
            yield pd.DataFrame({"rep": ids[linked], "root": root[linked]})

    spread = ready.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return spread.mapInPandas(compare, "rep long, root long")


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], least: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys`` in packs of whole groups with at least ``least`` rows where possible."""
    held: list[pd.DataFrame] = []
    size = 0
    for frame in frames:
        if frame.empty:
            continue
        held.append(frame)
        size += len(frame)
        if size < least:
            continue
        rows = pd.concat(held, ignore_index=True) if len(held) > 1 else frame
        new = [rows[k].to_numpy()[1:] != rows[k].to_numpy()[:-1] for k in keys]
        starts = np.flatnonzero(np.r_[True, np.any(new, axis=0)])
        end = starts[-1]  # the last group may go on in the next frame
        begin = 0
        while end - begin >= least:
            cut = starts[np.searchsorted(starts, begin + least)]
            yield rows.iloc[begin:cut]
            begin = cut
        held = [rows.iloc[begin:]]
        size = len(rows) - begin
    if size:
        yield pd.concat(held, ignore_index=True)


def _print_scorer(shingle_words: int):
    def make():
        def score(texts: list[str]) -> dict:
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            return {"fp": prints.view(np.int64)}

        return score

    return make


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Each document's fingerprint and the smallest id it reaches by links, itself included.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    spark = docs.sparkSession
    prints = score_texts(docs, id_col, text_col, "fp long", _print_scorer(shingle_words))
    prints = materialize(prints, spark, "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min(id_col).alias("rep"))
    groups = connected_components(fingerprint_links(distinct, radius, bucket_rows))
    classes = distinct.join(groups, F.col("rep") == F.col("node"), "left")
    classes = classes.select("fp", F.coalesce("component", "rep").alias("component_id"))
    found = prints.join(classes, "fp")
    return found.select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component_id")
    )


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The group of each distinct fingerprint ``fp``: the smallest fingerprint it reaches by links, as ``group``."""
    distinct = prints.select("fp").distinct()
    links = fingerprint_links(distinct.withColumn("rep", F.col("fp")), radius, bucket_rows)
    joined = distinct.join(connected_components(links), F.col("fp") == F.col("node"), "left")
    return joined.select("fp", F.coalesce("component", "fp").alias("group"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be NULL:
    of several rows with the smallest id one is kept, and rows with other texts
    are not touched by what happens to their id elsewhere.
    """
    spark = docs.sparkSession
    name = "fingerprint of " + " ".join(docs.columns)  # differs from every column
    rows = annotate(docs, text_col, name, "fp long", _print_scorer(SHINGLE_WORDS))
    packed = rows.select(
        F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), F.col(f"`{name}`.fp").alias("fp"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Written once, since the row numbers must be the same in every later read.
    packed = materialize(packed, spark, "numbered-documents")
    key = F.col("doc").getField(id_col)
    first = packed.groupBy("fp").agg(F.min(F.struct(key.isNull().alias("none"), key.alias("id"), "row")).alias("first"))
    first = materialize(first, spark, "first-documents")
    kept = first.join(fingerprint_groups(first), "fp").groupBy("group").agg(F.min("first").alias("first"))
    extra = packed.select("row").join(kept.select("first.row"), "row", "left_anti")
    return packed.join(extra, "row", "left_anti").select("doc.*")
