"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over the words whose presence goes
with the label; all other words count as one common term, so that a single
telling word weighs little in a long text. The examples nearest by exact cosine similarity vote with a
weight that falls with their distance, and the share of toxic votes is turned
into a probability by a curve fitted on the examples themselves, each judged
without its own vote. The voters are returned as evidence.

The examples are a bounded sample, so their index has a bounded size and is
broadcast. It is an inverted index in blocks of examples: a term's largest
weight in each block bounds the similarity of every example there, and blocks
whose bound can't reach the best found so far are never scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import append_column, bounded_sample, checkpoint, map_rows

WORD = re.compile(r"[^\W\d_]+")
BLOCK = 64
#: Searches that a worker remembers.
REMEMBERED = 100_000
#: The common term of all words that tell nothing about the label. No text holds it as a word.
OTHER = ""


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors, with block-max pruning."""

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        rows = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
        columns = np.fromiter((t for v in vectors for t in v), np.int64, len(rows))
        weights = np.fromiter((w for v in vectors for w in v.values()), np.float64, len(rows))
        order = np.lexsort((rows, columns))
        self.starts = np.searchsorted(columns[order], np.arange(terms + 1))
        self.blocks, self.places, self.weights = rows[order] // BLOCK, rows[order] % BLOCK, weights[order]
        self.size = len(vectors)
        self.bounds = np.zeros((terms, -(-len(vectors) // BLOCK)))
        np.maximum.at(self.bounds, (columns, rows // BLOCK), weights)
        # Terms that many examples hold are kept as full rows.
        self.common = {}
        for term in np.flatnonzero(np.diff(self.starts) > len(vectors) // 8):
            span = slice(self.starts[term], self.starts[term + 1])
            self.common[int(term)] = full = np.zeros((self.bounds.shape[1], BLOCK))
            full[self.blocks[span], self.places[span]] = self.weights[span]

    def _scores(self, query: dict[int, float], blocks: np.ndarray) -> np.ndarray:
        """Similarities of the examples in some blocks, a row for each block."""
        scores = np.zeros((len(blocks), BLOCK))
        row = np.full(self.bounds.shape[1], -1)
        row[blocks] = np.arange(len(blocks))
        for term, weight in query.items():
            if term in self.common:
                scores += weight * self.common[term][blocks]
                continue
            span = slice(self.starts[term], self.starts[term + 1])
            rows = row[self.blocks[span]]
            used = rows >= 0
            scores[rows[used], self.places[span][used]] += weight * self.weights[span][used]
        # Rounding keeps equal vectors in the order of their positions.
        return np.round(scores, 9)

    def nearest(self, query: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples with a similarity above zero, ties by position, and their similarities."""
        if not query or not self.size:
            return np.zeros(0, np.int64), np.zeros(0)
        bounds = np.array(list(query.values())) @ self.bounds[list(query)]
        first = np.argsort(-bounds, kind="stable")[: 1 + k // BLOCK]
        scores = self._scores(query, first).ravel()
        reached = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        blocks = np.flatnonzero((bounds >= reached - 1e-8) & (bounds > 0))
        scores = self._scores(query, blocks).ravel()
        last = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        above = np.flatnonzero(scores > last)
        equal = np.flatnonzero(scores == last)[: k - len(above)] if last > 0 else above[:0]
        best = np.concatenate([above[np.lexsort((above, -scores[above]))], equal])
        return blocks[best // BLOCK] * BLOCK + best % BLOCK, scores[best]


def _isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best rising step curve through (x, y), by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value in np.unique(x):
        hits = y[x == value]
        pools.append([hits.mean(), len(hits), value, value])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, size, _, high = pools.pop()
            before = pools[-1]
            pools[-1] = [(before[0] * before[1] + mean * size) / (before[1] + size), before[1] + size, before[2], high]
    return np.array([v for p in pools for v in p[2:]]), np.array([p[0] for p in pools for _ in range(2)])


@dataclass
class ToxicityModel:
    """Labelled examples, the words they are compared by, and the curve from votes to probabilities."""

    idf: dict[str, float]
    keys: pa.Array
    key_type: str
    toxic: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    #: Probability for texts without words; and the points of the curve.
    without: float = 0.0
    curve: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.array([0.0, 1.0]), np.array([0.0, 1.0])))

    def __post_init__(self):
        self.number = {w: k for k, w in enumerate(self.idf)}
        self._known: dict[tuple, tuple] = {}

    def vector(self, text: str | None) -> dict[int, float]:
        """The unit TF-IDF vector of a whole text."""
        return unit_vector(term_counts(text, self.number), self.number, self.idf)

    def _nearest(self, vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, one more than vote; texts alike in their telling words are searched once."""
        known = tuple(vector.items())
        if known not in self._known:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[known] = self.index.nearest(vector, self.neighbours + 1)
        return self._known[known]

    def vote(self, vector: dict[int, float], but: int = -1) -> tuple[float | None, np.ndarray, np.ndarray]:
        """The toxic share of the neighbours' votes (None without neighbours), the neighbours and their similarities."""
        found, similar = self._nearest(vector)
        kept = np.flatnonzero(found != but)[: self.neighbours]
        found, similar = found[kept], similar[kept]
        if not len(found):
            return None, found, similar
        weights = 1 / (1.05 - np.minimum(similar, 1))
        return float(weights @ self.toxic[found] / weights.sum()), found, similar

    def score(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        """The probability that a text is toxic, the examples that voted and their similarities."""
        share, found, similar = self.vote(self.vector(text))
        return self.without if share is None else float(np.interp(share, *self.curve)), found, similar


def term_counts(text: str | None, number: dict[str, int]) -> dict[str, int]:
    words = WORD.findall((text or "").lower())
    counts = Counter([w for w in words if w in number])
    if others := len(words) - counts.total():
        counts[OTHER] = others
    return counts


def unit_vector(counts: dict[str, int], number: dict[str, int], idf: dict[str, float]) -> dict[int, float]:
    weights = {number[w]: (1 + math.log(n)) * idf[w] for w, n in sorted(counts.items())}
    length = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / length for t, w in weights.items()}


def telling_words(examples: DataFrame, max_words: int, min_chi_square: float) -> dict[str, float]:
    """Inverse document frequency of the words whose presence depends on the label, strongest first.

    ``examples`` has ``text`` and ``toxic``. The chi-square test of word and
    label must reach ``min_chi_square``; the default of 30 leaves about one
    chance finding in ten million words.
    """

    def count(batch: pa.RecordBatch) -> dict:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            seen[toxic].update(set(WORD.findall(text.as_py().lower())))
        words = list(seen[0] | seen[1])
        return {"word": pa.array(words, pa.string()), "clean": pa.array([seen[0][w] for w in words], pa.int64()), "toxic": pa.array([seen[1][w] for w in words], pa.int64())}

    n, n_toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_clean = n - n_toxic
    if not n_toxic or not n_clean:
        return {}
    words = map_rows(examples.select("text", "toxic"), count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("a"), F.sum("toxic").alias("b"))
    chi = f"{n}D * pow(a * ({n_toxic}D - b) - b * ({n_clean}D - a), 2) / ((a + b) * ({n}D - a - b) * {n_clean}D * {n_toxic}D)"
    chosen = words.where(f"a + b between 5 and {n - 1}").withColumn("chi", F.expr(chi)).where(F.col("chi") >= min_chi_square)
    return {r.word: math.log(n / (r.a + r.b)) + 1 for r in chosen.orderBy(F.desc("chi"), "word").limit(max_words).collect()}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_examples: int = 20_000, max_words: int = 4096, neighbours: int = 15, min_chi_square: float = 30.0,
) -> ToxicityModel:
    """Learn from about ``max_examples`` rows of ``labels`` (key and 0/1 label) whose key is in ``docs``.

    Null labels and texts teach nothing, and copies of a text count as one
    example with the label of the smallest key. Without any example every
    score is 0.
    """
    chosen = bounded_sample(labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)"), max_examples)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").where("text is not null")
    examples = checkpoint(texts.groupBy(F.xxhash64("text")).agg(F.min(F.struct("key", "toxic", "text")).alias("x")).select("x.*"))
    idf = telling_words(examples, max_words, min_chi_square) | {OTHER: 1.0}
    number = {w: k for k, w in enumerate(idf)}

    def counts(batch: pa.RecordBatch) -> dict:
        found = [term_counts(t.as_py(), number) for t in batch.column(2)]
        return {"key": batch.column(0), "toxic": batch.column(1), "words": pa.array([list(c.items()) for c in found], pa.map_(pa.string(), pa.int32()))}

    kind = docs.schema[key].dataType.simpleString()
    rows = map_rows(examples, counts, f"key {kind}, toxic int, words map<string,int>").orderBy("key").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(float)
    vectors = [unit_vector(dict(x), number, idf) for x in rows.column("words").to_pylist()]
    # Examples alike in their words share blocks, which makes the blocks' bounds tight.
    order = sorted(range(len(vectors)), key=lambda i: (sorted(vectors[i], key=lambda t: (-vectors[i][t], t)), i))
    order = [i for i in order if vectors[i]]
    silent = toxic[[not v for v in vectors]] if vectors else toxic
    # Of equal vectors only the first few can be among the nearest, so the index needs no others.
    copies = Counter()
    kept = []
    for i in order:
        copies[alike := tuple(vectors[i].items())] += 1
        if copies[alike] <= neighbours + 1:
            kept.append(i)
    place = {i: k for k, i in enumerate(kept)}
    index = BlockMaxIndex([vectors[i] for i in kept], len(idf))
    model = ToxicityModel(idf, rows.column("key").combine_chunks().take(pa.array(kept, pa.int64())), kind, toxic[kept], index, neighbours)
    votes = [model.vote(vectors[i], place.get(i, -1))[0] for i in order]
    judged = np.array([v is not None for v in votes], bool)
    # Texts without words: the share among such examples, or else among all.
    model.without = float((silent if len(silent) else toxic).mean()) if len(toxic) else 0.0
    model._known.clear()
    if judged.any():
        model.curve = _isotonic(np.round(np.array([v for v in votes if v is not None]), 3), toxic[order][judged])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: a ``score`` (the probability of label 1) and its ``evidence``.

    Evidence lists the voting examples, nearest first, with their similarity
    and label. Texts without words (null and empty ones too) have no evidence
    and get the toxic share of such examples. An old column ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.Array:
        known = shared.value
        scores, found, similar = zip(*(known.score(t.as_py()) for t in batch.column(text)), strict=True)
        voters = np.concatenate(found)
        ends = np.cumsum([0, *map(len, found)])
        evidence = pa.StructArray.from_arrays(
            [known.keys.take(pa.array(voters)), pa.array(np.concatenate(similar)), pa.array(known.toxic[voters].astype(np.int32))], ["example", "similarity", "label"]
        )
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), evidence)], ["score", "evidence"])

    return append_column(docs, "toxicity", f"struct<score:double,evidence:array<struct<example:{model.key_type},similarity:double,label:int>>>", score)
