"""Removal of lines that repeat across documents (boilerplate, licences, navigation).

Every task notes the hashes of its lines in two Bloom filters, one for hashes
seen once and one for hashes seen at least twice. Merged over all tasks, the
second filter holds every line that occurs in two documents or more, and a few
others. Only such suspects are shuffled, with their full text, to count
their documents exactly and to choose the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import checkpoint

BLANKS = " \t\n\v\f\r"
#: Filter bits per document, and the most bits that one filter (and so one broadcast, of 32 MB) may have.
BITS_PER_DOCUMENT, MOST_BITS = 128, 1 << 28
#: Bytes of a filter that are merged at a time.
CHUNK = 1 << 15


def line_keys(text: str | None, min_length: int) -> dict[bytes, list[str]]:
    """The keys of a text's long lines, with the lines as written.

    A key is the line in UTF-8 without ASCII white space at its ends and with A to Z in lower case.
    """
    keys: dict[bytes, list[str]] = {}
    for line in (text or "").split("\n"):
        if len(line) >= min_length and len(bare := line.strip(BLANKS)) >= min_length:
            keys.setdefault(bare.encode("utf-8", "surrogatepass").lower(), []).append(line)
    return keys


class SeenTwice:
    """Two Bloom filters: what has been added, and what has been added more than once."""

    def __init__(self, bits: int):
        self.mask = np.uint64(bits - 1)
        self.once, self.twice = np.zeros(bits, bool), np.zeros(bits, bool)

    def add(self, hashes: np.ndarray) -> None:
        new, counts = np.unique(hashes, return_counts=True)
        a, b = new & self.mask, (new >> np.uint64(32)) & self.mask
        again = (counts > 1) | (self.once[a] & self.once[b])
        self.twice[a[again]] = self.twice[b[again]] = True
        self.once[a] = self.once[b] = True


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64)


def repeated_hashes(docs: DataFrame, text: str, min_length: int, bits: int) -> np.ndarray:
    """A filter, as packed bits, that holds the hash of every key found in more than one row of ``docs``."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            seen.add(_hashes(k for t in batch.column(0) for k in line_keys(t.as_py(), min_length)))
        once, twice = (np.packbits(x).reshape(-1, min(CHUNK, bits // 8)) for x in (seen.once, seen.twice))
        for k in np.flatnonzero(once.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([k], pa.int32()), "once": [once[k].tobytes()], "twice": [twice[k].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = (np.frombuffer(x, np.uint8) for x in parts)
                if k in merged:
                    before, both = merged[k]
                    once, twice = before | once, both | twice | (before & once)
                merged[k] = once, twice
        for k, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([k], pa.int32()), "twice": [twice.tobytes()]})

    noted = docs.select(text).mapInArrow(note, "chunk int, once binary, twice binary").repartition("chunk")
    packed = np.zeros((max(1, bits // 8 // CHUNK), min(CHUNK, bits // 8)), np.uint8)
    for row in noted.mapInArrow(merge, "chunk int, twice binary").collect():
        packed[row.chunk] = np.frombuffer(row.twice, np.uint8)
    return packed.reshape(-1)


def repeated_lines(docs: DataFrame, key: str, text: str, min_length: int, min_documents: int) -> DataFrame:
    """Per document that must lose lines: its ``document`` key and those ``lines`` as written."""
    bits = min(MOST_BITS, 1 << max(16, (docs.count() * BITS_PER_DOCUMENT - 1).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_hashes(docs, text, min_length, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, mask = shared.value, np.uint64(bits - 1)
        hit = lambda at: (filled[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
        for batch in batches:
            found = [(row, k, lines) for row, t in enumerate(batch.column(1)) for k, lines in line_keys(t.as_py(), min_length).items()]
            hashes = _hashes(k for _, k, _ in found)
            chosen = np.flatnonzero(hit(hashes & mask) & hit((hashes >> np.uint64(32)) & mask))
            rows, keys, lines = zip(*(found[i] for i in chosen)) if len(chosen) else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "document": batch.column(0).take(pa.array(rows, pa.int64())), "line_key": pa.array(keys, pa.binary()),
                "lines": pa.array([sorted(set(x)) for x in lines], pa.list_(pa.string())),
            })

    kind = docs.schema[key].dataType.simpleString()
    found = checkpoint(docs.where(F.col(key).isNotNull()).select(key, text).mapInArrow(suspects, f"document {kind}, line_key binary, lines array<string>"))
    counted = found.select("document", "line_key").distinct().groupBy("line_key").agg(F.count("*").alias("n"), F.max("document").alias("keeper"))
    repeated = counted.where(F.col("n") >= min_documents).select("line_key", "keeper")
    dropped = found.join(repeated, "line_key").where("document <> keeper")
    return dropped.groupBy("document").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` without the lines that repeat across documents, plus ``n_lines`` (before) and ``n_dropped``.

    A line repeats when its key (see ``line_keys``) has at least ``min_length``
    characters and occurs in at least ``min_documents`` documents. It stays in
    the document with the largest key. The other lines stay in order. Null
    texts become empty ones of one line. Documents with a null key keep their
    lines and aren't counted; rows with equal keys count as one document. Old
    columns ``n_lines`` and ``n_dropped`` are replaced.
    """
    drops = repeated_lines(docs, key, text, min_length, min_documents).toDF("document with drops", "lines to drop")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    joined = docs.withColumn("n_lines", F.size(lines).cast("long")).join(drops, F.col(key) == F.col("document with drops"), "left")
    kept = F.filter(lines, lambda line: ~F.array_contains("lines to drop", line))
    joined = joined.withColumn("lines to drop", F.when(F.col("lines to drop").isNotNull(), kept))
    return (
        joined.withColumn("n_dropped", F.when(F.col("lines to drop").isNull(), 0).otherwise(F.col("n_lines") - F.size("lines to drop")).cast("long"))
        .withColumn(text, F.coalesce(F.array_join("lines to drop", "\n"), F.col(text), F.lit("")))
        .drop("document with drops", "lines to drop")
    )
