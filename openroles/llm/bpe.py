"""Encoding and decoding texts with a given BPE tokenizer, reusing chunks that documents share.

A rolling hash over the text's bytes cuts it into chunks at white space, so a
passage is cut alike wherever it stands and is encoded once per worker. A new
chunk is put together from its words, each encoded once too. Every join
between two chunks is then checked by encoding the words on both sides
together; where that differs, the two chunks are encoded as one, and the new
joins are checked in turn until all agree. The result equals encoding the
whole text.

Edge cases: NULL counts as an empty text, which has no tokens; very long texts
are encoded whole; special tokens written out in a text are encoded as the
tokenizer does. Only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache
from itertools import filterfalse

import numpy as np
from pyspark.sql import DataFrame

from openroles.llm.batches import score_texts

#: A cut falls on average after so many words.
CHUNK_WORDS = 64
#: Bytes that the rolling hash covers.
HASH_BYTES = 16
#: Words that a worker remembers before it starts afresh; a million take about 200 MB.
REMEMBERED = 1_000_000
#: For so many words it remembers one chunk and two joins.
WORDS_PER_CHUNK = 25

#: Words with the white space before them.
_WORDS = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
#: The same, with punctuation after a word's last letter on its own, so that "end," and "end" are one word.
_BARE_WORDS = re.compile(
    r"[ \t\n\r]*[^ \t\n\r.,;:!?*#$%&]*[a-zA-Zà-öø-ÿ](?=[.,;:!?*#$%&]*(?:[ \t\n\r]|\Z))"
    r"|[.,;:!?*#$%&]+(?=[ \t\n\r]|\Z)|[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+"
)
_PRIME = 0x9E3779B97F4A7C15


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers what it has seen."""

    def __init__(self, tokenizer, chunk_words: int = CHUNK_WORDS, remembered: int = REMEMBERED):
        self.tokenizer = tokenizer
        self.chunk_words = chunk_words
        self.remembered = remembered
        # Token ids are held as packed bytes, which join quickly and take little room.
        self.kind = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        # Words can be reused inside a chunk only if the tokenizer splits the text before it merges.
        self.pieces = None
        if tokenizer.pre_tokenizer:
            spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str("ab,")]
            self.pieces = _BARE_WORDS if spans == [(0, 2), (2, 3)] else _WORDS
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.joins: dict[tuple[str, str], bool] = {}
        self._powers(1 << 16)

    def _powers(self, size: int) -> None:
        """Powers of an odd number modulo 2**64, and of its inverse."""
        inverse = pow(_PRIME, -1, 1 << 64)
        self.up = np.cumprod(np.full(size, _PRIME, np.uint64), dtype=np.uint64)
        self.down = np.cumprod(np.full(size, inverse, np.uint64), dtype=np.uint64)

    def cut(self, text: str) -> list[str]:
        """The text in chunks. Cuts depend only on the bytes just before them."""
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        if len(data) <= HASH_BYTES:
            return [text] if text else []
        if len(data) > len(self.up):
            self._powers(2 * len(data))
        blank = (data == 32) | (data == 10) | (data == 9) | (data == 13)
        at = np.flatnonzero(blank[HASH_BYTES:] & ~blank[HASH_BYTES - 1 : -1]) + HASH_BYTES
        sums = np.cumsum(data * self.up[: len(data)], dtype=np.uint64)
        before = np.where(at > HASH_BYTES, sums[at - HASH_BYTES - 1], np.uint64(0))
        rolled = (sums[at - 1] - before) * self.down[at - 1]
        at = at[(rolled >> np.uint64(40)) % np.uint64(self.chunk_words) == 0]
        raw = data.tobytes()
        ends = [0, *at.tolist(), len(raw)]
        return [raw[a:b].decode("utf-8", "surrogatepass") for a, b in zip(ends, ends[1:], strict=False)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind, e.ids).tobytes() for e in found]

    def _learn_words(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.words]
        self.words.update(zip(new, self._encode(new), strict=True))

    def _learn_chunks(self, chunks: set[str]) -> None:
        if self.pieces is None:
            whole = [c for c in chunks if c not in self.chunks]
            self.chunks.update(zip(whole, self._encode(whole), strict=True))
            return
        new = {c: self.pieces.findall(c) for c in chunks if c not in self.chunks}
        seen = self.words.__contains__
        self._learn_words({w for words in new.values() for w in filterfalse(seen, words)})
        known = self.words.__getitem__
        for chunk, words in new.items():
            self.chunks[chunk] = b"".join(map(known, words))

    def _wrong_joins(self, texts: list[list[str]]) -> set[tuple[str, str]]:
        """Pairs of chunks whose adjoining words encode differently together than apart."""
        ends = {}
        for chunks in texts:
            for pair in zip(chunks, chunks[1:], strict=False):
                if pair not in ends:
                    ends[pair] = (_WORDS.findall(pair[0][-100:])[-1], _WORDS.match(pair[1])[0])
        new = list({p for p in ends.values() if p not in self.joins})
        self._learn_words({w for pair in new for w in pair})
        for pair, together in zip(new, self._encode([a + b for a, b in new]), strict=True):
            self.joins[pair] = self.words[pair[0]] + self.words[pair[1]] == together
        return {pair for pair, words in ends.items() if not self.joins[words]}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of every text."""
        if len(self.words) > self.remembered:
            self.words = {}
        if len(self.chunks) * WORDS_PER_CHUNK > self.remembered:
            self.chunks = {}
        if len(self.joins) * WORDS_PER_CHUNK > 2 * self.remembered:
            self.joins = {}
        cuts = [self.cut(t) for t in texts]
        self._learn_chunks(set().union(*cuts))
        while wrong := self._wrong_joins(cuts):
            merged = set()
            for k, chunks in enumerate(cuts):
                out = chunks[:1]
                for left, right in zip(chunks, chunks[1:], strict=False):
                    if (left, right) in wrong:
                        out[-1] += right
                        merged.add(out[-1])
                    else:
                        out.append(right)
                cuts[k] = out
            new = [c for c in merged if c not in self.chunks]
            self.chunks.update(zip(new, self._encode(new), strict=True))
        known = self.chunks.__getitem__
        return [np.frombuffer(b"".join(map(known, chunks)), self.kind).tolist() for chunks in cuts]


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str, chunk_words: int, remembered: int) -> ChunkEncoder:
    """One encoder for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkEncoder(tokenizer, chunk_words, remembered)


def encode_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_words: int = CHUNK_WORDS,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Token ids and the decoded text of every document: ``id_col``, ``n_tokens``, ``ids``, ``decoded``.

    ``tokenizer_json`` is the content of a tokenizer file. Truncation and
    padding are off and no special tokens are added. ``remembered`` bounds the
    words that a worker keeps; it trades memory for time and changes no result.
    """
    return _tokenized(docs, tokenizer_json, id_col, text_col, chunk_words, remembered, digest=False)


def token_digests(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_words: int = CHUNK_WORDS,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Like :func:`encode_documents`, with SHA-256 digests in place of the ids and the decoded text.

    ``ids_sha256`` is taken of the decimal ids joined by one space,
    ``decoded_sha256`` of the decoded text in UTF-8.
    """
    return _tokenized(docs, tokenizer_json, id_col, text_col, chunk_words, remembered, digest=True)


def _tokenized(docs, tokenizer_json, id_col, text_col, chunk_words, remembered, digest: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encoder = _worker_encoder(shared.value, chunk_words, remembered)
        tokenizer = encoder.tokenizer
        decimal = [str(i) for i in range(tokenizer.get_vocab_size())]
        sha = hashlib.sha256

        def score(texts: list[str]) -> dict:
            ids = encoder.encode(texts)
            decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
            counts = [len(i) for i in ids]
            if not digest:
                return {"n_tokens": counts, "ids": ids, "decoded": decoded}
            return {
                "n_tokens": counts,
                "ids_sha256": [sha(" ".join(map(decimal.__getitem__, row)).encode()).hexdigest() for row in ids],
                "decoded_sha256": [sha(d.encode()).hexdigest() for d in decoded],
            }

        return score

    fields = "ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>, decoded string"
    return score_texts(docs, id_col, text_col, f"n_tokens long, {fields}", make)
