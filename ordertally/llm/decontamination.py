"""Benchmark questions that leaked into documents, also with other numbers and names.

Windows of eight words are joined by hash between benchmark and documents, once
word for word and once as templates, in which numbers, units of measure and
names (of any number of words) are typed placeholders. A capitalised word that
begins a sentence may be a name or not, so templates are made for both readings.

Matching windows on one diagonal (the same distance between the two positions)
belong to one passage, as do those on diagonals that a window leads between.
It counts when it covers enough words. Each name of the question must stand for
one name in the document, and the other way round, unless the verbatim windows
are enough by themselves. Numbers and units are free to differ.

The benchmark is never broadcast whole. A bit map of fixed size marks the
hashes of its windows, so that documents send only windows that may match into
the join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import checkpoint, map_rows
from ordertally.llm.words import BASE, Words, mixed, together

WINDOW = 8
#: Items of fewer tokens than a window are one window; below this many they say too little to be told from chance.
LEAST_TOKENS = 5
#: Tokens that a passage must cover, or the whole item if it is shorter.
COVERED = 13
#: Templates with fewer plain words than this are left out, since placeholders alone match anything.
LEAST_WORDS = 4
#: Places whose templates are made at once: each sentence that begins in a window doubles its readings.
BLOCK = 1 << 14
MAP_BITS = 1 << 24

UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg lb oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years percent dollar dollars cent cents euro euros".split()
)
PLAIN, NUMBER, UNIT, NAME, OPENING = range(5)
SCHEMA = "key {}, place int, place_end int, word int, word_end int, tokens int, form int, hash long, names array<string>, sure array<boolean>"


class Templates(Words):
    """Words of several texts with their kinds.

    A word with a capital only at its start is a name, or an ``OPENING`` if it
    begins a sentence or line. ``follows`` marks the further words of a name,
    ``places`` counts the words before each one without those.
    """

    def __init__(self, texts: list[str]):
        super().__init__(texts)
        stops = np.flatnonzero(np.isin(self.codes, [ord(c) for c in "\n!.:?"]))
        begins = np.diff(np.searchsorted(stops, self.starts), prepend=-1) > 0
        first, second = self.codes[self.starts], self.codes[np.minimum(self.starts + 1, len(self.codes) - 1)]
        self.kinds = np.where(self.numeric, NUMBER, PLAIN).astype(np.int8)
        capital = self.capitals[first] & (self.ends - self.starts > 1) & ~self.capitals[second]
        self.kinds[capital] = np.where(begins[capital], OPENING, NAME)
        self.kinds[np.isin(self.hashes, _unit_hashes())] = UNIT
        self.follows = np.zeros(len(self.kinds), bool)
        self.follows[1:] = (self.kinds[1:] == NAME) & (self.kinds[:-1] >= NAME) & (self.starts[1:] - self.ends[:-1] == 1)
        self.places = np.concatenate([[0], np.cumsum(~self.follows)])
        heads = np.append(np.flatnonzero(~self.follows), len(self.kinds))
        #: Where a name that begins at each word ends.
        self.after = heads[np.searchsorted(heads, np.arange(len(self.kinds)), side="right")]

    def verbatim(self, length: int) -> tuple[np.ndarray, ...]:
        """The first word, end, names (none) and hash of every window of ``length`` words within one text."""
        count = max(len(self.kinds) - length + 1, 0)
        hashes = np.full(count, length, np.uint64)
        for k in range(length):
            hashes = hashes * np.uint64(BASE) + self.hashes[k : k + count]
        words = np.flatnonzero(self.owner[:count] == self.owner[length - 1 :]) if count else np.zeros(0, np.int64)
        return words, words + length, np.zeros(len(words), np.int64), mixed(hashes[words])

    def templates(self, length: int) -> Iterator[tuple[np.ndarray, ...]]:
        """The same for every reading of ``length`` tokens as a template, in blocks. Bit k of the names is set where token k is one."""
        # Windows may run over the end of the last text before they are dropped.
        more = np.arange(len(self.kinds), len(self.kinds) + length)
        kinds = np.concatenate([self.kinds, np.zeros(length, np.int8)])
        after = np.concatenate([self.after, more + 1])
        plain = (kinds == PLAIN) | (kinds == OPENING)
        codes = np.where(plain, np.concatenate([self.hashes, np.zeros(length, np.uint64)]), kinds.astype(np.uint64))
        following = np.where(kinds == NAME, after, np.arange(len(kinds)) + 1)
        # A window can't begin within a name, but can after an opening that is no part of it.
        begins = np.flatnonzero(~self.follows | (np.roll(self.kinds, 1) == OPENING))
        for block in range(0, len(begins), BLOCK):
            first = at = begins[block : block + BLOCK]
            hashes, words, names = np.full(len(at), ~length & 0xFFFF, np.uint64), np.zeros(len(at), np.int8), np.zeros(len(at), np.int64)
            for k in range(length):
                forked = np.flatnonzero(kinds[at] == OPENING)
                scaled = hashes * np.uint64(BASE)
                hashes = np.concatenate([scaled + codes[at], scaled[forked] + np.uint64(NAME)])
                names = np.concatenate([names | ((kinds[at] == NAME).astype(np.int64) << k), names[forked] | (1 << k)])
                words = np.concatenate([words + plain[at], words[forked]])
                first, at = np.concatenate([first, first[forked]]), np.concatenate([following[at], after[at[forked]]])
            # Templates of plain words alone are verbatim windows.
            kept = (words >= LEAST_WORDS) & (words < length) & (at <= self.firsts[self.owner[first] + 1])
            yield first[kept], at[kept], names[kept], mixed(hashes[kept])

    def named(self, word: int, end: int, names: int) -> tuple[list[str], list[bool]]:
        """The names behind the placeholders of a template, and whether each surely is one as it stands."""
        found, sure = [], []
        while word < end and names:
            after = int(self.after[word]) if names & 1 else word + 1
            if names & 1:
                found.append(self.joined[self.starts[word] : self.ends[after - 1]].lower())
                sure.append(bool(self.kinds[word] == NAME and not self.follows[word]))
            word, names = after, names >> 1
        return found, sure


@cache
def _unit_hashes() -> np.ndarray:
    return np.array([Words([unit]).hashes[0] for unit in sorted(UNITS)])


def _windows(rows: DataFrame, key: str, text: str, marked=None) -> DataFrame:
    """Windows of each text: all of an item's, or a document's ``marked`` ones. ``tokens`` is the number of words of the text.

    ``form`` is the length of a verbatim window, or that of a template below zero.
    """
    forms = marked and marked.value[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for first, texts in together([t or "" for t in batch.column(1).to_pylist()]):
                templates = Templates(texts)
                sizes = np.diff(templates.firsts)
                for form in forms or [sign * length for length in range(LEAST_TOKENS, WINDOW + 1) for sign in (1, -1)]:
                    for words, ends, names, hashes in [templates.verbatim(form)] if form > 0 else templates.templates(-form):
                        owners = templates.owner[words]
                        if marked:
                            at = hashes & np.uint64(MAP_BITS - 1)
                            chosen = np.flatnonzero((marked.value[0][at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)
                        else:  # Only a short item has shorter windows, namely itself.
                            whole = (words == templates.firsts[owners]) & (ends == templates.firsts[owners + 1])
                            chosen = np.flatnonzero((sizes[owners] >= LEAST_TOKENS) & (whole | (abs(form) == WINDOW)))
                        for k in chosen.tolist():
                            word, end, owner = int(words[k]), int(ends[k]), owners[k]
                            begin, place = templates.firsts[owner], templates.places[templates.firsts[owner]]
                            rows.append((
                                first + owner, templates.places[word] - place, templates.places[end] - place, word - begin, end - begin,
                                sizes[owner], form, hashes[k].view(np.int64), *templates.named(word, end, int(names[k])),
                            ))
            if rows:
                number, *columns = zip(*rows, strict=True)
                kinds = [*[pa.int32()] * 6, pa.int64(), pa.list_(pa.string()), pa.list_(pa.bool_())]
                names = ["place", "place_end", "word", "word_end", "tokens", "form", "hash", "names", "sure"]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(number)), *map(pa.array, columns, kinds)], ["key", *names])

    kind = rows.schema[key].dataType.simpleString()
    return rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, SCHEMA.format(kind))


def _covered(windows: list[dict]) -> int:
    """The number of an item's words in at least one of the windows."""
    total = end = 0
    for start, stop in sorted((w["word"], w["word_end"]) for w in windows):
        total += max(stop - max(start, end), 0)
        end = max(end, stop)
    return total


def _agreeing(windows: list[dict]) -> list[dict]:
    """The templates of a passage whose names agree; none if sure names contradict each other.

    What may be no name, or only a part of one, takes just its own windows out.
    """
    pairs = Counter(pair for w in windows for pair in zip(w["names"], w["values"], w["certain"], strict=True))
    there, back = {}, {}
    for (name, value, certain), _ in sorted(pairs.items(), key=lambda x: (not x[0][2], -x[1], x[0])):
        if name not in there and value not in back:
            there[name], back[value] = value, name
        elif certain and there.get(name) != value:
            return []
    return [w for w in windows if all(there.get(n) == v for n, v in zip(w["names"], w["values"], strict=True))]


def passages(windows: list[dict]) -> Iterator[tuple[int, bool]]:
    """For each passage among the matching windows of a document and an item: the words that it covers, and whether it is verbatim."""
    group: dict[int, int] = {}

    def root(diagonal: int) -> int:
        while group.setdefault(diagonal, diagonal) != diagonal:
            diagonal = group[diagonal]
        return diagonal

    for w in windows:
        group[root(w["shift"])] = root(w["shift_end"])
    parts: dict[int, list[dict]] = {}
    for w in windows:
        parts.setdefault(root(w["shift"]), []).append(w)
    for part in parts.values():
        verbatim = [w for w in part if w["form"] > 0]
        alone = _covered(verbatim)
        covered = _covered(verbatim + _agreeing([w for w in part if w["form"] < 0]))
        yield covered, covered == alone


def leaked_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: the two keys, ``covered_tokens``, ``item_tokens`` and
    ``same_values`` (whether numbers, names and units are those of the item).
    Rows with a null key, null and empty texts, and items of fewer than five
    tokens never match. Rows with equal keys count as one text.
    """
    items = checkpoint(_windows(benchmark, item_key, item_text))
    bits = items.select((F.col("hash").bitwiseAND(MAP_BITS - 1)).cast("int").alias("bit")).distinct().toArrow().column("bit").to_numpy()
    filled = np.zeros(MAP_BITS, bool)
    filled[bits] = True
    forms = sorted(r.form for r in items.select("form").distinct().collect())
    marked = docs.sparkSession.sparkContext.broadcast((np.packbits(filled, bitorder="little"), forms))
    found = _windows(docs, key, text, marked) if forms else _windows(docs.limit(0), key, text)
    sides = found.select(
        F.col("key").alias("document"), F.col("place").alias("at"), F.col("place_end").alias("at_end"), "form", "hash", F.col("names").alias("values"), F.col("sure").alias("known"),
    )
    pairs = sides.join(items.withColumnRenamed("key", "item"), ["form", "hash"]).where(F.size("values") == F.size("names"))
    window = F.struct(
        "form", "word", "word_end", "names", "values", F.zip_with("sure", "known", lambda a, b: a & b).alias("certain"),
        (F.col("at") - F.col("place")).alias("shift"), (F.col("at_end") - F.col("place_end")).alias("shift_end"),
    )
    matches = pairs.groupBy("document", "item").agg(F.max("tokens").alias("item_tokens"), F.collect_set(window).alias("windows"))

    def judge(batch: pa.RecordBatch) -> dict:
        rows = []
        for k, (tokens, windows) in enumerate(zip(batch["item_tokens"].to_pylist(), batch["windows"], strict=True)):
            leaks = [p for p in passages(windows.as_py()) if p[0] >= min(COVERED, tokens)]
            if leaks:
                rows.append((k, max(covered for covered, _ in leaks), tokens, any(same for _, same in leaks)))
        number, covered, tokens, same = zip(*rows, strict=True) if rows else ((), (), (), ())
        taken = pa.array(number, pa.int64())
        return {
            key: batch["document"].take(taken), item_key: batch["item"].take(taken),
            "covered_tokens": pa.array(covered, pa.int32()), "item_tokens": pa.array(tokens, pa.int32()), "same_values": pa.array(same, pa.bool_()),
        }

    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    return map_rows(matches, judge, f"`{key}` {kinds[0]}, `{item_key}` {kinds[1]}, covered_tokens int, item_tokens int, same_values boolean")
