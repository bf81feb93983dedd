"""Byte-pair encoding and decoding with a stored vocabulary.

``Vocabulary.load`` reads a tokenizer file whose words end in a suffix mark and
whose text is normalised by Unicode composition, white-space replacement and
lower-casing. ``encode_texts`` and ``decode_tokens`` apply it to DataFrames. A
word is merged with a priority queue of merge ranks over a doubly linked list
of its symbols; queue entries that a neighbouring merge has made stale are
skipped. Tokens are decoded by concatenating their vocabulary strings.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import append_column

#: Encoded chunks of text that a worker remembers for reuse, and the longest such chunk.
REMEMBERED_CHUNKS, REMEMBERED_LENGTH = 500_000, 64


@cache
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else the next free one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Vocabulary:
    """Token strings, merge ranks and text rules of one tokenizer."""

    def __init__(self, spec: dict):
        model = spec["model"]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]], [x["type"] for x in spec["pre_tokenizer"]["pretokenizers"]]
        if model["type"] != "BPE" or kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or spec["decoder"] or model["continuing_subword_prefix"]:
            raise ValueError("unsupported tokenizer file: it must normalise by NFC, Replace and Lowercase, and split words by a pattern into bytes")
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        # Tokens of each byte within a word and at its end; -1 where the vocabulary has none.
        self.inner = [self.ids.get(c, -1) for c in byte_symbols()]
        self.final = [self.ids.get(c + self.suffix, -1) for c in byte_symbols()]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special = special
        self.strings = {i: s for s, i in (self.ids | special).items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def merge(self, word: str) -> list[int]:
        """The tokens of one word: always apply the best-ranked merge next, the leftmost one first among equals."""
        ranks, merged = self.ranks.get, self.merged
        units = word.encode("utf-8", "replace")
        tokens = [self.inner[b] for b in units[:-1]] + [self.final[units[-1]]]
        if -1 in tokens:
            tokens = [t for t in tokens if t >= 0]
        end = len(tokens)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # An entry holds a merge's rank above the position of its left symbol.
        queue = [rank << 32 | k for k, pair in enumerate(zip(tokens, tokens[1:])) if (rank := ranks(pair)) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if right == end or ranks((tokens[left], tokens[right])) != rank:
                continue  # stale: one of the two symbols has been merged since
            tokens[left], tokens[right] = merged[rank], -1
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if (rank := ranks((tokens[left], tokens[right]))) is not None:
                    heappush(queue, rank << 32 | left)
            if (first := before[left]) >= 0 and (rank := ranks((tokens[first], tokens[left]))) is not None:
                heappush(queue, rank << 32 | first)
        return [t for t in tokens if t >= 0]

    def _encoded(self, chunk: str) -> bytes:
        """Tokens of text without blanks; its words are found by the tokenizer's pattern."""
        words = [chunk] if chunk.isalpha() else self._word.findall(chunk)
        tokens = b"".join([array("I", self.merge(word)).tobytes() for word in words])
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self._known) >= REMEMBERED_CHUNKS:
                self._known.clear()
            self._known[chunk] = tokens
        return tokens

    def _segment(self, text: str) -> bytes:
        if not text.isascii():
            # Each character is lower-cased by itself, so a final capital sigma becomes a plain one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known, encoded = self._known, self._encoded
        # No word holds white space, so text may be cut at blanks first and needs no blanks replaced.
        return b"".join([known[c] if c in known else encoded(c) for c in text.lower().replace("\n", " ").split(" ")])

    def encode(self, text: str | None) -> array:
        """Token ids of a whole text. Strings of special tokens become those tokens; a null text has none."""
        parts = self._special.split(text or "") if self._special else [text or ""]
        ids = array("I")
        for k, part in enumerate(parts):
            if k % 2:
                ids.append(self.special[part])
            elif part:
                ids.frombytes(self._segment(part))
        return ids

    def decode(self, ids: array | list[int]) -> str:
        """The vocabulary strings of the tokens, joined by blanks because words carry no white space of their own."""
        return " ".join(map(self.strings.__getitem__, ids))


@cache
def _loaded(text: str) -> Vocabulary:
    return Vocabulary(json.loads(text))


def _shared(df: DataFrame, path: str):
    """The file's text, broadcast (a vocabulary has a fixed size); each worker process parses it once."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``: the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens (zero bytes). ``vocabulary`` is the
    path of the tokenizer file on the submitting machine. All other columns
    pass unchanged; an old column ``tokens`` is replaced.
    """
    shared = _shared(docs, vocabulary)

    def encode(batch: pa.RecordBatch) -> pa.Array:
        known = _loaded(shared.value)
        return pa.array([known.encode(t.as_py()).tobytes() for t in batch.column(text)], pa.binary())

    return append_column(docs, "tokens", "binary", encode)


def decode_tokens(encoded: DataFrame, vocabulary: str, tokens: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its packed token ids (empty for null). An old ``decoded`` is replaced."""
    shared = _shared(encoded, vocabulary)

    def decode(batch: pa.RecordBatch) -> pa.Array:
        known = _loaded(shared.value)
        return pa.array([known.decode(array("I", t.as_py() or b"")) for t in batch.column(tokens)], pa.string())

    return append_column(encoded, "decoded", "string", decode)


def token_count(tokens: str = "tokens"):
    """The number of packed token ids in a column."""
    return (F.length(tokens) / 4).cast("long")
