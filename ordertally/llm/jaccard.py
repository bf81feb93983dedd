"""Exact Jaccard join of texts on their word shingles.

1. Texts with the same set of shingles form one class, so copies cost nothing.
2. Every shingle goes to the partition of its hash, which counts the classes
   that hold it. Shingles of one class can't be shared and are left out from
   then on. A class whose shared shingles are too few for any partner goes too.
3. The rest order their shingles from rare to common. Two sets that overlap
   enough have common shingles in their prefixes: at least one in prefixes of
   the shortest length, and ``k`` in prefixes that are ``k - 1`` longer. Each
   class chooses its ``k`` by what its prefix would cost: how many candidates the
   shingles bring, and how many of those share enough of them to be verified.
4. Shingles that a crowd of classes shares (near copies by the thousand) first
   compare their members with a leader, the least changed text among them.
   Members that it connects need no further comparison, and what each has in
   common with the leader rules out most pairs of the others. All remaining
   pairs with enough common prefix shingles are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import checkpoint, map_rows
from ordertally.llm.graph import connected_components
from ordertally.llm.words import together

WORDS, PERCENT = 5, 80
#: Shingles that one task counts at a time, on average.
PART = 1 << 22
#: The most common prefix shingles that a class may require, and the cost of verifying a pair relative to naming it.
MOST_SHARED, VERIFY_COST = 8, 20
#: A shingle in more prefixes than this has a crowd, whose members are first compared with its leader.
CROWD = 32


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles.

    Words are separated by ASCII white space, and A to Z are lower-cased. A
    text of fewer words than a shingle is one shingle; without words it has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    made = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        made = (made ^ (made >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : len(hashes) - size + 1 + k]
    made = (made ^ (made >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(made ^ (made >> np.uint64(31)))


def _digest(found: np.ndarray) -> int | None:
    return xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def _describe(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Each row's key, the size of its shingle set and the set's digest ``class`` (null without shingles)."""

    def run(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t.as_py(), words) for t in batch.column(1)]
        return {"key": batch.column(0), "size": pa.array(map(len, sets), pa.int64()), "class": pa.array(map(_digest, sets), pa.int64())}

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), run, f"key {kind}, size long, class long")


def _shared_shingles(docs: DataFrame, text: str, words: int, parts: int) -> DataFrame:
    """Shingles that at least two classes have: ``class``, ``shingle`` and the number of classes, ``held``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for _, group in together(texts):
                sets = {_digest(found): found for found in (shingles(t, words) for t in group) if len(found)}
                if not sets:
                    continue
                every = np.concatenate(list(sets.values()))
                classes = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(found) for found in sets.values()])
                part = (every % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, every, classes = part[order], every[order], classes[order]
                # Shingles of one class follow each other, so the class is written once for all of them.
                runs = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(classes, prepend=classes[0]) != 0))
                owners, lengths = classes[runs], np.diff(runs, append=len(every)).astype(np.uint32)
                numbers, starts = np.unique(part, return_index=True)
                cuts = [*starts.tolist(), len(every)]
                run_cuts = [*np.searchsorted(runs, starts).tolist(), len(runs)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(numbers), "shingles": [every[a:b].tobytes() for a, b in pairwise(cuts)],
                    "classes": [owners[a:b].tobytes() for a, b in pairwise(run_cuts)], "lengths": [lengths[a:b].tobytes() for a, b in pairwise(run_cuts)],
                })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
        every, owners, lengths = (b"".join(row[k] for row in packed) for k in range(3))
        every = np.frombuffer(every, np.int64)
        classes = np.repeat(np.frombuffer(owners, np.int64), np.frombuffer(lengths, np.uint32))
        _, places, times = np.unique(every, return_inverse=True, return_counts=True)
        again = times[places] > 1
        classes, every = classes[again], every[again]
        order = np.lexsort((classes, every))
        classes, every = classes[order], every[order]
        # A class may have come from several tasks.
        new = np.flatnonzero((np.diff(every, prepend=0) != 0) | (np.diff(classes, prepend=0) != 0)) if len(every) else np.zeros(0, np.int64)
        classes, every = classes[new], every[new]
        _, places, times = np.unique(every, return_inverse=True, return_counts=True)
        held = times[places]
        for start in range(0, len(every), 1 << 16):
            part = slice(start, start + (1 << 16))
            shared = held[part] > 1
            yield pa.RecordBatch.from_pydict({
                "class": pa.array(classes[part][shared]), "shingle": pa.array(every[part][shared]), "held": pa.array(held[part][shared].astype(np.int32)),
            })

    dealt = docs.select(text).mapInArrow(deal, "part long, shingles binary, classes binary, lengths binary").repartition(parts, "part")
    return dealt.mapInArrow(count, "class long, shingle long, held int")


def _least_overlap(size, percent: int):
    """The fewest shingles that a set of ``size`` shares with any partner."""
    return -(-size * percent // 100)


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Prefix shingles of each class: ``class``, ``size``, ``needed`` (how many of them a partner must share), ``shared`` (shared
    shingles of the whole class), ``centrality`` and ``shingle``.

    ``centrality`` is the mean number of classes that hold a shingle of the class. In a crowd of near copies, it is highest for the
    text with the fewest changes of its own.
    ``sets`` holds ``class``, ``size`` and the shared shingles with their frequencies, rare ones first.
    """

    def run(batch: pa.RecordBatch) -> dict:
        rows, wanted, totals, means, prefixes = [], [], [], [], []
        lists = batch.column(2)
        for row, (size, first, last) in enumerate(zip(batch.column(1).to_pylist(), lists.offsets[:-1].to_pylist(), lists.offsets[1:].to_pylist())):
            held = lists.values.field("held").to_numpy()[first:last]
            least = _least_overlap(size, percent)
            shortest = len(held) - least + 1
            # The named candidates of each longer prefix, and how many of them can share enough of its shingles.
            choices = np.arange(1, min(MOST_SHARED, least) + 1)
            named = np.cumsum(held)[np.minimum(shortest + choices - 1, len(held)) - 1]
            needed = int(choices[np.argmin(named + VERIFY_COST * named / choices)])
            length = shortest + needed - 1
            rows += [row] * length
            wanted += [needed] * length
            totals += [len(held)] * length
            means += [float(held.sum() / size)] * length
            prefixes.append(lists.values.field("shingle").to_numpy()[first : first + length])
        at = pa.array(rows, pa.int64())
        return {
            "class": batch.column(0).take(at), "size": batch.column(1).take(at), "needed": pa.array(wanted, pa.int32()),
            "shared": pa.array(totals, pa.int32()), "centrality": pa.array(means, pa.float64()), "shingle": pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)),
        }

    return map_rows(sets.select("class", "size", "shared"), run, "class long, size long, needed int, shared int, centrality double, shingle long")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of classes ``(a, b)`` with their sizes and the number of common shingles."""
    side = lambda name: sets.select(F.col("class").alias(name), F.col("size").alias(f"size_{name}"), F.col("shared.shingle").alias(f"set_{name}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "size_a", "size_b", F.size(F.array_intersect("set_a", "set_b")).alias("common"))


def _similar(common: Column, one: Column, other: Column, percent: int) -> Column:
    """Whether two sets of these sizes are similar enough with so many common shingles."""
    return common * (100 + percent) >= percent * (one + other)


def _links(overlaps: DataFrame, percent: int) -> DataFrame:
    return overlaps.where(_similar(F.col("common"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def _close(one: Column, other: Column, percent: int) -> Column:
    """Whether two sets' sizes allow them to be similar enough."""
    return (one * 100 >= other * percent) & (other * 100 >= one * percent)


def _named(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """``classes`` with the ``root`` of each one's component: itself where it is linked to none."""
    return classes.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share as many prefix shingles as the less demanding class needs.

    Per shingle, every member outside the component with the most members is paired with all members, so nothing is paired within
    that component. Two members of a crowd can have no more common shingles than either has in common with the leader (``led``),
    plus those that the leader lacks (``extra``, none for most copies). Pairs that can't be similar by this bound are left out.
    """
    rooted = members.groupBy("shingle", "root").count()
    largest = rooted.groupBy("shingle").agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("roots")).where("roots > 1")
    met = members.join(largest.select("shingle", "largest"), "shingle")
    few = met.where("root <> largest").select("shingle", *(F.col(c).alias(f"{c}_few") for c in ("class", "size", "needed", "root", "led", "extra")))
    most = F.least("led", "led_few") + F.least("extra", "extra_few")
    possible = _close(F.col("size"), F.col("size_few"), percent) & F.coalesce(_similar(most, F.col("size"), F.col("size_few"), percent), F.lit(True))
    # Two members outside the largest component meet twice.
    once = F.col("root") == F.col("largest")
    pairs = few.join(met, "shingle").where((F.col("root") != F.col("root_few")) & possible & (once | (F.col("class_few") < F.col("class"))))
    counted = pairs.groupBy(F.least("class", "class_few").alias("a"), F.greatest("class", "class_few").alias("b")).agg(
        F.count("*").alias("n"), F.min(F.least("needed", "needed_few")).alias("needed")
    )
    return counted.where("n >= needed")


def _led(prefixes: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare every crowd's members with its leader, the most central one.

    Returns the overlaps, and ``prefixes`` with ``led`` and ``extra``: the class's shared shingles that the leader of the shingle's crowd
    has, and those that it lacks. Both are null where there is no crowd.
    """
    leaders = prefixes.groupBy("shingle").agg(F.count("*").alias("n"), F.max_by("class", F.struct("centrality", "class")).alias("leader"))
    following = checkpoint(prefixes.join(leaders.where(F.col("n") > CROWD).select("shingle", "leader"), "shingle", "left"))
    overlaps = checkpoint(_overlaps(following.where("leader is not null").select(F.col("class").alias("a"), F.col("leader").alias("b")).distinct(), sets))
    held = overlaps.select(F.col("a").alias("class"), F.col("b").alias("leader"), F.col("common").alias("led"))
    return overlaps, following.join(held, ["class", "leader"], "left").withColumn("extra", F.col("shared") - F.col("led"))


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: its key, ``n_shingles`` (distinct ones) and ``component_id``.

    Two rows are linked when their common shingles are at least ``percent`` per
    cent of all that either has. ``component_id`` is the smallest key that can be
    reached over links, the row's own included; null keys are passed over.
    Texts without words, null ones too, are linked with nothing.
    """
    marked = checkpoint(_describe(docs, key, text, words))
    classes = checkpoint(marked.where("class is not null").groupBy("class").agg(F.min("key").alias("first"), F.min("size").alias("size")))
    total = marked.agg(F.sum("size")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // PART)
    lists = _shared_shingles(docs, text, words, parts).groupBy("class").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("shared"))
    sets = checkpoint(lists.join(classes.select("class", "size"), "class").where(F.size("shared") * 100 >= F.col("size") * percent))
    prefixes = checkpoint(_prefixes(sets, percent))
    overlaps, members = _led(prefixes, sets)
    links = _links(overlaps, percent).where("a <> b")
    members = checkpoint(_named(members, connected_components(links)))
    rest = _links(_overlaps(_candidates(members, percent), sets), percent)
    roots = connected_components(links.unionAll(rest))
    rooted = checkpoint(_named(classes, roots))
    names = rooted.groupBy("root").agg(F.min("first").alias("name"))
    components = rooted.join(names, "root").select("class", "name")
    return marked.join(components, "class", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("name", "key").alias("component_id")
    )
