"""Ranked search over bit-sliced Bloom signatures of documents.

Documents of similar length form a block. A signature has one row of bits per
hash value and one bit per document: a document's bit is set in the rows of
all its terms, so the common bits of a term's two rows hold every document with
that term, and a few others. Further signatures hold only the terms that a
document repeats at least twice, four and eight times.

For a query, the rows of its terms are added up with the terms' weights, each
signature scaled by what its number of repeats can be worth in a document of
that length. The sum is an upper bound of the document's score. Documents whose
bound stays below the query's ``k``-th best score so far are excluded; all others
are scored exactly. Weights come from all documents, so the best documents of
all tasks are merged by score.

Scores are integers: a term's weight ``w`` is ``floor(1000 * ln((2N + 2) / (2 df + 1)))``,
a document's ``m`` is ``25 + 75 n N div L``, and a term that occurs ``tf`` times adds
``w * (10^9 tf div (1000 tf + 8 m))``. ``N`` counts documents with terms, ``L`` all terms,
``n`` those of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.common import checkpoint
from ordertally.llm.words import together

#: Least numbers of repeats that have a signature of their own.
LEVELS = (1, 2, 4, 8)
#: Rows of a signature for each distinct term of the block's fullest document.
ROWS_PER_TERM = 8
#: Most documents of a block, queries whose bounds are computed together, and terms of all queries that one pass answers.
BLOCK, TOGETHER, PASS_TERMS = 1024, 128, 1 << 20
#: For each byte: a blank where no term holds it, the lower-case letter for A to Z, else itself.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII, with A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class TermCounts:
    """Each text's number of terms, ``lengths``, and its distinct terms: ``owner``, hash ``term`` and ``times``, by owner and hash."""

    def __init__(self, texts: list[str]):
        found = [terms_of(t) for t in texts]
        self.lengths = np.fromiter(map(len, found), np.int64, len(found))
        hashes = np.fromiter((h for terms in found for h in map(xxhash.xxh64_intdigest, terms)), np.uint64, int(self.lengths.sum()))
        owners = np.repeat(np.arange(len(found)), self.lengths)
        order = np.lexsort((hashes, owners))
        owners, hashes = owners[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
        starts = np.flatnonzero(new)
        self.owner, self.term, self.times = owners[starts], hashes[starts], np.diff(starts, append=len(hashes))


@dataclass
class Queries:
    """Queries as places in ``terms``, the sorted hashes of all their terms; those of query ``i`` lie from ``starts[i]`` on."""

    keys: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    repeats: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, keys: pa.Array, texts: list[str]) -> Queries:
        found = TermCounts(texts)
        terms, places = np.unique(found.term, return_inverse=True)
        return cls(keys, terms, np.searchsorted(found.owner, np.arange(len(texts) + 1)), places, found.times)


@dataclass
class Collection:
    """Numbers of documents with terms and of all their terms."""

    documents: int
    terms: int

    def weight(self, held: int) -> int:
        return floor(1000 * log((2 * self.documents + 2) / (2 * held + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length counts against its terms, times eight."""
        return 8 * (25 + 75 * lengths * self.documents // max(self.terms, 1))


def _worth(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + damping)


class Signatures:
    """The bit-sliced signatures of one block of documents."""

    def __init__(self, found: TermCounts, collection: Collection):
        count = len(found.lengths)
        most = int(np.bincount(found.owner, minlength=1).max())
        self.mask = np.uint64((1 << max(6, (ROWS_PER_TERM * most - 1).bit_length())) - 1)
        self.count = count
        self.slices, self.steps = [], []
        highest = np.zeros(count, np.int64)
        np.maximum.at(highest, found.owner, found.times)
        damping, before = collection.damping(found.lengths), np.zeros(count, np.int64)
        for level, following in zip(LEVELS, [*LEVELS[1:], None], strict=True):
            held = found.times >= level
            bits = np.zeros((int(self.mask) + 1, count), bool)
            for row in self._rows(found.term[held]):
                bits[row, found.owner[held]] = True
            self.slices.append(np.packbits(bits, axis=1))
            # A term with this bit, but not the next one, is repeated fewer times than the next level says.
            bound = _worth(np.maximum(highest if following is None else np.minimum(highest, following - 1), 1), damping)
            bound = np.maximum(bound, before)
            self.steps.append(bound - before)
            before = bound

    def _rows(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (terms & self.mask).astype(np.int64), ((terms >> np.uint64(32)) & self.mask).astype(np.int64)

    def bounds(self, queries: Queries, first: int, last: int) -> np.ndarray:
        """An upper bound of every document's score, for the queries from ``first`` to ``last``."""
        span = slice(queries.starts[first], queries.starts[last])
        places = queries.places[span]
        weights = (queries.repeats[span] * queries.weights[places])[:, None]
        sizes = np.diff(queries.starts[first : last + 1])
        total = np.zeros((last - first, self.count), np.int64)
        one, other = self._rows(queries.terms[places])
        for bits, step in zip(self.slices, self.steps, strict=True):
            both = bits[one] & bits[other]
            used = np.flatnonzero(both.any(axis=1))
            if not len(used):
                break
            present = np.unpackbits(both[used], axis=1, count=self.count) * weights[used]
            owners = np.repeat(np.arange(last - first), sizes)[used]
            begins = np.flatnonzero(np.diff(owners, prepend=-1))
            total[owners[begins]] += np.add.reduceat(present, begins, axis=0) * step
        return total


class Scorer:
    """Exact scores of documents of one block."""

    def __init__(self, found: TermCounts, queries: Queries, collection: Collection):
        at = np.minimum(np.searchsorted(queries.terms, found.term), len(queries.terms) - 1)
        held = queries.terms[at] == found.term
        self.width = len(queries.terms)
        self.cells = found.owner[held] * self.width + at[held]
        order = np.argsort(self.cells)
        self.cells = self.cells[order]
        self.values = (queries.weights[at] * _worth(found.times, collection.damping(found.lengths)[found.owner]))[held][order]

    def scores(self, queries: Queries, query: np.ndarray, document: np.ndarray) -> np.ndarray:
        """The score of each pair of a query and a document."""
        sizes = queries.starts[query + 1] - queries.starts[query]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(queries.starts[query] - ends + sizes, sizes)
        cells = np.repeat(document, sizes) * self.width + queries.places[at]
        found = np.minimum(np.searchsorted(self.cells, cells), max(len(self.cells) - 1, 0))
        if not len(self.cells):
            return np.zeros(len(query), np.int64)
        values = np.where(self.cells[found] == cells, self.values[found] * queries.repeats[at], 0)
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


class Best:
    """The ``k`` best documents of every query so far. Equal scores are ranked by key."""

    def __init__(self, queries: Queries, k: int):
        self.k, self.least = k, np.zeros(len(queries.keys), np.int64)
        self.table: pa.Table | None = None

    def add(self, query: np.ndarray, keys: pa.Array, scores: np.ndarray) -> None:
        use = np.flatnonzero((scores > 0) & (scores >= self.least[query]))
        if not len(use):
            return
        new = pa.table({"query": query[use], "key": keys.take(pa.array(use)), "score": scores[use]})
        both = new if self.table is None else pa.concat_tables([self.table, new])
        both = both.sort_by([("query", "ascending"), ("score", "descending"), ("key", "ascending")])
        owners = both.column("query").to_numpy()
        ranks = np.arange(len(owners)) - np.searchsorted(owners, owners)
        self.table = both.filter(pa.array(ranks < self.k)).combine_chunks()
        last = ranks == self.k - 1
        self.least[owners[last]] = both.column("score").to_numpy()[last]


def search_block(keys: pa.Array, texts: list[str], queries: Queries, collection: Collection, best: Best) -> None:
    """Add one block's documents to the best ones, scoring only those that their signatures don't exclude."""
    found = TermCounts(texts)
    if not len(found.term):
        return
    signatures, scorer = Signatures(found, collection), Scorer(found, queries, collection)
    for first in range(0, len(queries.keys), TOGETHER):
        last = min(first + TOGETHER, len(queries.keys))
        bounds = signatures.bounds(queries, first, last)
        # The documents with the highest bounds are scored first, so that their scores exclude more of the others.
        leading = np.argpartition(-bounds, min(best.k, len(texts)) - 1, axis=1)[:, : best.k]
        ahead = np.zeros(bounds.shape, bool)
        np.put_along_axis(ahead, leading, True, axis=1)
        for chosen in (ahead, ~ahead):
            query, document = np.nonzero(chosen & (bounds >= np.maximum(best.least[first:last], 1)[:, None]))
            best.add(query + first, keys.take(pa.array(document)), scorer.scores(queries, query + first, document))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of a batch in blocks, short texts first."""
    texts = [t or "" for t in batch.column(1).to_pylist()]
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    for start, group in together([texts[i] for i in order]):
        for cut in range(0, len(group), BLOCK):
            part = group[cut : cut + BLOCK]
            yield batch.column(0).take(pa.array(order[start + cut : start + cut + len(part)])), part


def _collection(docs: DataFrame, passes: list[Queries]) -> Collection:
    """Count all documents and their terms, and set the weights of the queries' terms."""
    terms = np.unique(np.concatenate([queries.terms for queries in passes]))
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        held, documents, words = np.zeros(len(asked), np.int64), 0, 0
        for batch in batches:
            for _, texts in _blocks(batch):
                found = TermCounts(texts)
                at = np.minimum(np.searchsorted(asked, found.term), len(asked) - 1)
                held += np.bincount(at[asked[at] == found.term], minlength=len(asked))
                documents += int((found.lengths > 0).sum())
                words += int(found.lengths.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.append(some, [-1, -2])), "n": pa.array(np.append(held[some], [documents, words]))})

    sums = docs.select("key", "text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counted = dict(zip(sums.column("place").to_pylist(), sums.column("n").to_pylist(), strict=True))
    collection = Collection(counted.pop(-1, 0), counted.pop(-2, 0))
    weights = np.array([collection.weight(counted.get(i, 0)) for i in range(len(terms))], np.int64)
    for queries in passes:
        queries.weights = weights[np.searchsorted(terms, queries.terms)]
    return collection


def _passes(queries: DataFrame) -> Iterator[Queries]:
    """The queries, read in order and cut so that each part has a bounded number of terms."""
    keys, texts, size = [], [], 0
    for row in queries.orderBy("key").toLocalIterator():
        keys.append(row.key)
        texts.append(row.text or "")
        size += len(texts[-1]) // 2 + 1
        if size >= PASS_TERMS:
            yield Queries.of(pa.array(keys), texts)
            keys, texts, size = [], [], 0
    if keys:
        yield Queries.of(pa.array(keys), texts)


def rank_documents(
    queries: DataFrame, docs: DataFrame, k: int = 10, query_key: str = "item_id", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every query with a score above zero: ``query``, ``rank`` from 1, the document's ``key`` and ``score``.

    A term that a query repeats counts as often. Equal scores are ranked by
    key. Null and empty texts have no terms: as documents they aren't found, as
    queries they find nothing. Rows with a null key are left out. Rows of ``docs``
    with equal keys are documents of their own; rows of ``queries`` with equal keys
    too, and their results are ranked together.
    """
    spark = docs.sparkSession
    asked = queries.where(F.col(query_key).isNotNull()).select(F.col(query_key).alias("key"), F.col(text).alias("text"))
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"query {asked.schema['key'].dataType.simpleString()}, key {docs.schema['key'].dataType.simpleString()}, score long"
    passes = [part for part in _passes(asked) if len(part.terms)]
    found = spark.createDataFrame([], schema)
    collection = _collection(docs, passes) if passes else None
    for part in passes:
        found = found.unionAll(checkpoint(docs.mapInArrow(_searcher(spark.sparkContext.broadcast(part), collection, k), schema)))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "key", "score")


def _searcher(shared, collection: Collection, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = Best(queries, k)
        for batch in batches:
            for keys, texts in _blocks(batch):
                search_block(keys, texts, queries, collection, best)
        if best.table is not None:
            for part in best.table.to_batches():
                yield pa.RecordBatch.from_arrays([queries.keys.take(part.column(0)), part.column(1), part.column(2)], ["query", "key", "score"])

    return run
