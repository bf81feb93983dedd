"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts are summed by Spark over a bounded sample of labelled texts.
The resulting log-probability matrix (``BUCKETS`` x languages) has a fixed
size per language and is broadcast; texts are scored in numpy, a whole Arrow
batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import bounded_sample, map_rows

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Characters handled at once; longer texts are cut into pieces that overlap by two characters.
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            yield row, text[start : start + PIECE + 2]


def _chunks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of texts in groups of about ``PIECE`` characters."""
    rows, parts, size = [], [], 0
    for row, piece in _pieces(texts):
        rows.append(row)
        parts.append(piece)
        size += len(piece)
        if size >= PIECE:
            yield rows, parts
            rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def trigram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row of the text, bucket of the trigram) arrays covering every trigram that holds a letter.

    Texts are lower-cased, and whatever is no letter counts as one blank. Each text is framed by blanks.
    """
    letters = _letters()
    for rows, parts in _chunks(texts):
        codes = np.frombuffer("".join(f" {p.lower()} " for p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter((len(p.lower()) + 2 for p in parts), np.int64, len(parts))
        owner = np.repeat(np.asarray(rows), sizes)
        codes = np.where(letters[codes], codes, np.uint32(32))
        mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
        mixed ^= mixed >> np.uint32(15)
        keep = (owner[:-2] == owner[2:]) & (codes[1:-1] != 32)
        yield owner[:-2][keep], (mixed & np.uint32(BUCKETS - 1))[keep]


@dataclass
class LanguageModel:
    """Learned languages, their log priors, and log probabilities of each bucket per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability; (``und``, 0) for texts without letters."""
        total = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts), bool)
        for owner, bucket in trigram_buckets(texts):
            if len(owner):
                starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                total[owner[starts]] += np.add.reduceat(self.log_probability[bucket], starts, axis=0, dtype=np.float64)
                seen[owner[starts]] = True
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total += self.log_prior
        best = total.argmax(axis=1)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        score = np.where(seen, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[k] if s else UNDETERMINED for k, s in zip(best, seen, strict=True)], score


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn a model from about ``max_texts`` labelled texts (all of them when there are fewer).

    Rows with a null text or language teach nothing. Without any labelled text the model knows no language.
    """

    def count(batch: pa.RecordBatch) -> dict:
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        names = sorted(set(langs))
        number = np.array([names.index(x) for x in langs])
        counts = np.zeros(len(names) * BUCKETS, np.int64)
        for owner, bucket in trigram_buckets(texts):
            counts += np.bincount(number[owner] * BUCKETS + bucket, minlength=len(counts))
        used = np.flatnonzero(counts)
        return {"lang": pa.array(names).take(pa.array(used // BUCKETS)), "bucket": pa.array((used % BUCKETS).astype(np.int32)), "n": pa.array(counts[used])}

    rows = bounded_sample(labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(), max_texts)
    counted = map_rows(rows, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    counts[counted["bucket"], np.searchsorted(languages, counted["lang"]) if languages else []] += counted["n"]
    # Equal priors: the mix of languages in the sample says little about a text of some length.
    prior = np.zeros(len(languages))
    return LanguageModel(languages, prior, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``lang_pred`` and ``score`` (the posterior probability of that language).

    Null or letterless texts give ``und`` with score 0. Whole texts are scored, however long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        languages, scores = shared.value.predict(batch.column(1).to_pylist())
        return {"key": batch.column(0), "lang_pred": pa.array(languages, pa.string()), "score": pa.array(scores)}

    kind = docs.schema[key].dataType.simpleString()
    scored = map_rows(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), score, f"key {kind}, lang_pred string, score double")
    return scored.withColumnRenamed("key", key)
