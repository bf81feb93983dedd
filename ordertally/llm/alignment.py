"""Alignment of two tokenizers' tokens over the same texts.

One tokenizer splits text into bytes (a ``tokenizers`` file), the other into
pieces (a ``sentencepiece`` model). Both token sequences of a text are reduced
to the byte offsets at which tokens end. Where the same offset ends a token of
each, the sequences can be cut, which gives the smallest groups of tokens that
cover the same bytes.

Long stretches of a text have one token of each kind per group. There the two
lists of ends are equal at a constant shift of their indexes, so whole slices
are compared, each twice as long as the one before, and halved again after a
difference. Only the irregular group at the difference is walked token by
token; it sets the new shift.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertally.llm.common import map_rows
from ordertally.llm.tokenization import byte_symbols

#: How byte-level tokenizers split text into words before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Groups of tokens whose text a worker remembers.
REMEMBERED_GROUPS = 1 << 17
#: Rows whose tokens are held at once.
SLICE = 256
#: Texts of these characters only. All Unicode versions class them alike, so either library splits them the same way.
SETTLED = regex.compile(r"[\t\n\r\x20-\x7E\xA1-\xAC\xAE-ſΑ-ΡΣ-ωА-яぁ-ん一-龥]*")


class BytePairs:
    """The byte-level tokenizer: ``encode`` gives token ids, ``units`` the bytes of each id, ``sizes`` their number.

    ``lossless`` says that tokens always hold the bytes of their text, as nothing normalises it and every byte is a token.
    """

    def __init__(self, spec: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_str(spec)
        self.slow.no_padding()
        self.slow.no_truncation()
        # The strings of special tokens are plain text here.
        self.slow.encode_special_tokens = True
        model = json.loads(spec)["model"]
        code = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.units = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in model["vocab"].items():
            self.units[i] = bytes(code[c] for c in token if c in code)
        self.sizes = np.fromiter(map(len, self.units), np.uint64)
        self.lossless = not json.loads(spec)["normalizer"] and len({unit for unit in self.units if len(unit) == 1}) == 256
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        special = {token["id"] for token in json.loads(spec)["added_tokens"]}
        ranks = {unit: i for i, unit in enumerate(self.units) if unit and i not in special}
        # Where ids rise with the order of merges they can serve as ranks, which the faster library needs.
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if merged == sorted(merged) else None

    def encode(self, text: str) -> list[int]:
        if self.fast and SETTLED.fullmatch(text):
            return self.fast.encode_ordinary(text)
        return self.slow.encode(text, add_special_tokens=False).ids


class Pieces:
    """The piece tokenizer, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        names = self.model.id_to_piece(list(range(size)))
        self.units = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode("utf-8") for i, name in enumerate(names)
        ]
        self.sizes = np.fromiter(map(len, self.units), np.uint64)

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class GroupTexts(dict):
    """The text of a group of tokens, made when first asked for. A group is two ids, or two lists of ids as tuples."""

    def __missing__(self, group: tuple) -> str:
        if len(self) >= REMEMBERED_GROUPS:
            self.clear()
        a, b = group
        self[group] = text = f"{a}|{b}" if isinstance(a, int) else ",".join(map(str, a)) + "|" + ",".join(map(str, b))
        return text


GROUP_TEXTS = GroupTexts()


def align(a_ids: list[int], b_ids: list[int], a: array, b: array) -> tuple[list[str], list[int], list[int]]:
    """Groups as text (``a1,a2|b1``), and the places of tokens that aren't the last of their group, on both sides.

    ``a`` and ``b`` are the tokens' ends: both rise, and their last values are equal.
    """
    groups: list[str] = []
    a_inner: list[int] = []
    b_inner: list[int] = []
    text_of, i, j, end = GROUP_TEXTS.__getitem__, 0, 0, len(a)
    while i < end:
        first, second, width = i, j, 4
        while (part := a[i : i + width]) == b[j : j + width] and part:
            i += len(part)
            j += len(part)
            width *= 2
        while width := width // 2:
            if (part := a[i : i + width]) == b[j : j + width]:
                i += len(part)
                j += len(part)
        if i > first:
            groups += map(text_of, zip(a_ids[first:i], b_ids[second:j]))
        if i < end:
            first, second, x, y = i, j, a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            a_inner += range(first, i)
            b_inner += range(second, j)
            i += 1
            j += 1
            groups.append(text_of((tuple(a_ids[first:i]), tuple(b_ids[second:j]))))
    return groups, a_inner, b_inner


def append_in_slices(df: DataFrame, name: str, kind: str, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` with one more column, made for a few rows at a time, as a row's tokens take many times the memory of its text."""
    rest = df.drop(name)
    schema = StructType([*rest.schema.fields, *StructType.fromDDL(f"{name} {kind}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                yield pa.RecordBatch.from_arrays([*part.columns, make(part)], [*part.schema.names, name])

    return rest.mapInArrow(run, schema)


@cache
def _loaded(spec: str, model: str) -> tuple[BytePairs, Pieces]:
    return BytePairs(spec), Pieces(base64.b64decode(model))


def align_text(text: str | None, byte_pairs: BytePairs, pieces: Pieces) -> dict:
    """Both encodings of one text, aligned; without tokens where the text is empty or one of them doesn't keep its bytes."""
    none = {"n_a": 0, "n_b": 0, "groups": "", "links": b""}
    if not text:
        return none
    spaced = " " + text
    a_ids, b_ids = byte_pairs.encode(spaced), pieces.encode(text)
    whole = spaced.encode("utf-8", "surrogatepass")
    for known, ids in (byte_pairs, a_ids), (pieces, b_ids):
        if known is not byte_pairs or not byte_pairs.lossless:
            if b"".join(map(known.units.__getitem__, ids)) != whole:
                return none
    a, b = np.array(a_ids, np.uint32), np.array(b_ids, np.uint32)
    ends = [array("Q", np.cumsum(known.sizes[ids]).tobytes()) for known, ids in ((byte_pairs, a), (pieces, b))]
    groups, a_inner, b_inner = align(a_ids, b_ids, *ends)
    links = np.delete(a, a_inner) << 16 | np.delete(b, b_inner)
    return {"n_a": len(a_ids), "n_b": len(b_ids), "groups": ";".join(groups), "links": links.astype("<u4").tobytes()}


def align_tokens(docs: DataFrame, byte_pairs: str, pieces: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``alignment`` of both tokenizers' tokens for every whole text.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the piece
    tokenizer; ``groups`` lists the aligned groups (``a1,a2|b1;a3|b2,b3``);
    ``links`` packs, for every token of one kind that ends where one of the other
    kind does, both ids into a little-endian unsigned 32-bit integer (the
    byte-level id in the upper half). Both vocabularies have fewer than 65,536
    tokens. Null and empty texts, and texts that a tokenizer changes, have no
    tokens. Other columns pass unchanged; an old ``alignment`` is replaced.
    """
    with open(byte_pairs, encoding="utf-8") as file, open(pieces, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), base64.b64encode(model.read()).decode()))
    kind = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.binary())])

    def make(batch: pa.RecordBatch) -> pa.Array:
        known = _loaded(*shared.value)
        return pa.array([align_text(t.as_py(), *known) for t in batch.column(text)], kind)

    return append_in_slices(docs, "alignment", "struct<n_a: long, n_b: long, groups: string, links: binary>", make)


def link_counts(aligned: DataFrame, links: str = "links") -> DataFrame:
    """How many links of the whole table hold each id pair: ``link`` and ``n``.

    One token of a pair ends with the other, so a token forms at most as many
    pairs as it has bytes, and the result stays under a million rows for
    vocabularies of this size, however many texts there are.
    """

    def count(batch: pa.RecordBatch) -> dict:
        found, n = np.unique(np.frombuffer(b"".join(x.as_py() or b"" for x in batch.column(0)), "<u4"), return_counts=True)
        return {"link": pa.array(found.astype(np.int64)), "n": pa.array(n)}

    return map_rows(aligned.select(links), count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, counts: DataFrame, links: str = "links") -> DataFrame:
    """``aligned`` with ``rated``: of each row's links, ``n_links``, ``count_sum`` and ``n_best``.

    ``count_sum`` adds up how often each link's id pair occurs in ``counts`` (see ``link_counts``); ``n_best`` is the
    number of links whose pair is the most frequent one of its piece, ties included.
    """
    table = counts.orderBy("link").toArrow()
    pairs, n = (table.column(c).to_numpy() for c in ("link", "n"))
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, pairs & 0xFFFF, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs.astype(np.uint32), n, n == most[pairs & 0xFFFF]))

    def rate(batch: pa.RecordBatch) -> pa.Array:
        known, times, best = shared.value
        packed = [x.as_py() or b"" for x in batch.column(links)]
        starts = np.cumsum([0, *(len(x) // 4 for x in packed)])
        at = np.searchsorted(known, np.frombuffer(b"".join(packed), "<u4"))
        total, good = (np.concatenate([[0], np.cumsum(x[at])]).astype(np.int64) for x in (times, best))
        columns = [np.diff(starts), total[starts[1:]] - total[starts[:-1]], good[starts[1:]] - good[starts[:-1]]]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_links", "count_sum", "n_best"])

    return append_in_slices(aligned, "rated", "struct<n_links: long, count_sum: long, n_best: long>", rate)
