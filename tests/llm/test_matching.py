"""Shingle join, signature search and token alignment against brute force, on small rows with odd ones among them."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ordertally.llm import alignment, jaccard, signatures

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def words(pick, count, of=300):
    return " ".join("w" + "abcdefghij"[k % 10] + str(k) for k in (pick.randrange(of) for _ in range(count)))


def edited(pick, text, edits):
    found = text.split(" ")
    for _ in range(edits):
        found[pick.randrange(len(found))] = f"new{pick.randrange(10**6)}"
    return " ".join(found)


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, copies, near copies, a crowd of near copies, texts that share a passage, and odd texts."""
    pick = random.Random(5)
    base, passage = words(pick, 150), words(pick, 60)
    made = [words(pick, 20 + k * 3) for k in range(40)]
    made += [made[7]] * 4 + [made[9].upper(), made[9].replace(" ", " \n\t", 3)]
    made += [edited(pick, text, edits) for text in made[20:40] for edits in (1, 2, 4)]
    made += [edited(pick, base, pick.randrange(1, 6)) for _ in range(120)]
    made += [words(pick, 15) + " " + passage + " " + words(pick, k) for k in range(0, 80, 2)]
    return made + [None, "", " \n ", "one", "One", "one two three", "a b c d e", "a b c d e f", words(pick, 30_000, 5000), "Ｗide \x85 ß\x00"]


def shingle_set(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered(text)) if w]
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_shingle_join_matches_brute_force(spark, texts):
    sets = [shingle_set(t) for t in texts]
    holders = defaultdict(list)
    for k, found in enumerate(sets):
        for shingle in found:
            holders[shingle].append(k)
    name = list(range(len(texts)))
    links = [
        (k, other) for k, found in enumerate(sets)
        for other, n in Counter(j for s in found for j in holders[s] if j < k).items() if 100 * n >= 80 * (len(found) + len(sets[other]) - n)
    ]
    for _ in range(12):
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, size string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(docs).collect()}
    assert found == {k: (len(sets[k]), name[k]) for k in range(len(texts))}


def test_shingle_join_of_odd_tables(spark):
    assert jaccard.similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, None), (9, "a b c d e f g")]
    found = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in found) == Counter([(None, 2, 4), (4, 2, 4), (4, 2, 4), (2, 0, 2), (9, 3, 9)])


def scores(queries, docs):
    """All scores above zero by the plain formula: (query, rank, document, score)."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = {k: Counter(pattern.findall(lowered(t))) for k, t in docs}
    lengths = {k: sum(c.values()) for k, c in counted.items()}
    n, total = sum(1 for v in lengths.values() if v), sum(lengths.values())
    held = Counter(term for c in counted.values() for term in c)
    for key, text in queries:
        asked = Counter(pattern.findall(lowered(text)))
        found = []
        for k, c in counted.items():
            m = 25 + 75 * lengths[k] * n // max(total, 1)
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, r in asked.items() if t in c)
            found += [(-score, k)] if score > 0 else []
        yield from ((key, rank, k, -score) for rank, (score, k) in enumerate(sorted(found)[:10], 1))


def test_search_matches_brute_force(spark, texts, monkeypatch):
    pick = random.Random(2)
    docs = list(enumerate(texts))
    queries = [(-k, " ".join(pick.choices((texts[pick.randrange(100)] or "x").split(" "), k=12)) + " wa0 WA0") for k in range(30)]
    queries += [(100, None), (101, ""), (102, "nowhere"), (103, texts[7]), (104, texts[-2]), (105, "ｗide ß")]
    monkeypatch.setattr(signatures, "PASS_TERMS", 2000)
    frame = lambda rows, names: spark.createDataFrame(rows, names)
    found = signatures.rank_documents(frame(queries, "item_id long, text string"), frame(docs, "doc_id long, text string").repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == sorted(scores(queries, docs))


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red"), (2, None), (3, "red"), (4, "blue")], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "RED"), (None, "red")], "item_id long, text string")
    assert [(r.rank, r.key) for r in signatures.rank_documents(queries, docs).orderBy("rank").collect()] == [(1, 3), (2, 1), (3, 1)]
    assert signatures.rank_documents(queries.limit(0), docs).count() == 0
    assert signatures.rank_documents(queries, docs.limit(0)).count() == 0


def groups_of(text, byte_pairs, pieces):
    """Tokens between common ends, from plain sets of offsets."""
    ids = byte_pairs.slow.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    units = [[known.units[i] for i in found] for known, found in zip((byte_pairs, pieces), ids)]
    if not text or not b"".join(units[0]) == b"".join(units[1]) == (" " + text).encode():
        return []
    ends = [list(accumulate(map(len, u))) for u in units]
    common = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, e in zip(side, end) if low < e <= high] for side, end in zip(ids, ends)) for low, high in zip([0, *common], common)]


def test_alignment_matches_brute_force(spark):
    pick = random.Random(3)
    # Texts made up for the test: special tokens as plain text, unusual characters, and texts that a tokenizer changes.
    odd = [None, "", " ", "a", "<|endoftext|> <s></s> x", "don't  stop\n\n\tnow", "▁x", "日本語 naïve ﬁ 😀", "a\x00b", "é", "ab" * 4000]
    many = [" ".join(pick.choices(["unbelievable", "Zürich", "12345", "tokenization,", "la", "ñandú", "\n", "xqzt"], k=40)) for _ in range(60)]
    texts = odd + many + many[:3]
    byte_pairs, pieces = alignment.BytePairs(open(BYTES, encoding="utf-8").read()), alignment.Pieces(open(PIECES, "rb").read())
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    aligned = alignment.align_tokens(docs, BYTES, PIECES).select("doc_id", "alignment.*").checkpoint()
    rated = {r.doc_id: r for r in alignment.rate_links(aligned, alignment.link_counts(aligned)).collect()}
    expected = [groups_of(t or "", byte_pairs, pieces) for t in texts]
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for k, groups in enumerate(expected):
        links = [counts[a[-1], b[-1]] for a, b in groups]
        assert rated[k].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (rated[k].n_a, rated[k].n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert tuple(rated[k].rated) == (len(groups), sum(links), sum(n == most[b[-1]] for n, (_, b) in zip(links, groups)))


def test_both_byte_libraries_split_settled_characters_alike():
    pick = random.Random(1)
    known = alignment.BytePairs(open(BYTES, encoding="utf-8").read())
    settled = [c for c in map(chr, range(0x20, 0xA000)) if alignment.SETTLED.fullmatch(c)]
    for _ in range(500):
        text = "".join(pick.choice(settled if pick.random() < 0.5 else " abcdeAB12.'s\n\t") for _ in range(60))
        assert known.fast.encode_ordinary(text) == known.slow.encode(text, add_special_tokens=False).ids


def test_alignment_of_an_empty_table(spark):
    aligned = alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).select("doc_id", "alignment.*")
    assert alignment.rate_links(aligned, alignment.link_counts(aligned)).where(F.lit(True)).count() == 0
