"""Text operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ordertally.llm import chat, decontamination, language, line_dedup, tokenization, toxicity, warc
from ordertally.llm.common import BATCH_BYTES, map_rows
from ordertally.llm.graph import connected_components

DOCS = "doc_id long, text string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(seed, count, of=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(of)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, nulls, empty texts and one very long text, plus a clashing column."""
    texts = [words(k, 30 + k % 50) for k in range(60)]
    texts += [texts[3]] * 5 + [texts[4] + " more", texts[4] + " less", None, "", "  \n ", "one", words(99, 60_000, 4000)]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS + ", n_lines string").repartition(3).checkpoint()


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


# Texts made up for the test: special tokens, composed and unusual characters, long words.
@pytest.mark.parametrize("text", [
    None, "", " \n\t ", "Hello, WORLD!! it's 2024", "a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ café İstanbul ß", "中文 😀 x\x00y", "ab" * 3000, "don't I'VE <|END",
])
def test_tokens_match_the_reference_library(text):
    from tokenizers import Tokenizer

    ours, theirs = tokenization.Vocabulary.load(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    expected = theirs.encode(text or "", add_special_tokens=False).ids
    assert list(ours.encode(text)) == expected
    assert ours.decode(expected) == theirs.decode(expected, skip_special_tokens=False)


def test_tokens_round_trip_in_spark(docs):
    known = tokenization.Vocabulary.load(VOCABULARY)
    decoded = tokenization.decode_tokens(tokenization.encode_texts(docs, VOCABULARY), VOCABULARY)
    for row in decoded.withColumn("n", tokenization.token_count()).collect():
        ids = known.encode(row.text)
        assert (row.n, row.decoded, row.n_lines) == (len(ids), known.decode(ids), "x")


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(4000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = [r.bytes for r in map_rows(texts, lambda batch: {"bytes": [batch.nbytes]}, "bytes long").collect()]
    assert sum(sizes) >= 4000 * 10_000 and max(sizes) < 2 * BATCH_BYTES


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(k, 0) for k in range(1, 201)}


def test_repeated_lines_match_brute_force(spark):
    shared, rare = "This licence line is long enough to be shared.", "Another line that only four of the documents hold."
    rows = [(k, f"own {k}\n{'  ' * (k % 3)}{shared.upper() if k % 2 else shared}\t\n" + (rare if k < 4 else "short")) for k in range(9)]
    rows += [(20, None), (21, ""), (22, f"{shared}\n{shared}"), (None, shared)]
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept[22].text == f"{shared}\n{shared}" and kept[None].n_dropped == 0
    assert [(kept[k].n_lines, kept[k].n_dropped) for k in (0, 20, 21, 22)] == [(3, 1), (1, 0), (1, 0), (2, 0)]
    assert kept[1].text == f"own 1\n{rare}" and kept[8].text == "own 8\nshort"
    assert kept[20].text == ""


def test_leaks_with_other_numbers_and_names(spark):
    items = spark.createDataFrame([
        (1, "If Tom buys 12 apples and Ann buys 7 apples from the market near town, how many apples do Tom and Ann have?"), (2, "what is five plus six"), (3, None), (4, "two words"),
    ], "item_id long, text string")
    story = "So if {} buys {} apples and {} buys {} apples from the market near town, how many apples do {} and {} have?"
    docs = spark.createDataFrame([
        (1, story.format("Bob", 30, "Eve", 9, "Bob", "Eve")), (2, story.format("Bob", 30, "Eve", 9, "Eve", "Eve")), (3, "he asked what is five plus six today"),
        (4, "two words"), (5, None), (6, ""), (7, story.format("Tom", 12, "Ann", 7, "Tom", "Ann")),
    ], DOCS)
    leaks = decontamination.leaked_items(docs, items)
    assert {(r.doc_id, r.item_id, r.same_values) for r in leaks.collect()} == {(1, 1, False), (3, 2, True), (7, 1, True)}
    assert decontamination.leaked_items(docs, items.limit(0)).count() == 0


def test_leaks_whose_sentences_begin_with_names(spark):
    items = spark.createDataFrame([
        (1, "Tom has 12 apples. Ann has 7 apples. How many apples do they have together?"),
        (2, "A train leaves Boston at 9 with 80 guests and then stops for 5 minutes near the old bridge"),
    ], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Bob has 30 apples. Eve has 9 apples. How many apples do they have together?"), (2, "We know that Bob has 30 apples. Eve Miller has 9 apples, how many apples do they have together?"),
        (3, "a train leaves New York at 7 with 60 guests and then stops for 3 minutes"), (4, "Bob has 30 pears. How many apples do they have together?"),
    ], DOCS)
    found = {(r.doc_id, r.item_id, r.same_values) for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {(1, 1, False), (2, 1, False), (3, 2, False)}


def test_leaks_with_a_value_that_disagrees(spark):
    rest = "and then gives all of them to the children who wait at the gate of the school"
    items = spark.createDataFrame([(1, f"if she buys 5 pens for 5 dollars {rest}"), (2, "if a farmer has 12 sheep and buys 7 more sheep then how many sheep are there"), (3, f"today Tom met Tom {rest[::-1]}")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"if she buys 6 pens for 5 dollars {rest}"), (2, "if a farmer has 5 sheep and buys 5 more sheep then how many sheep are there"), (3, f"today Bob met Eve {rest[::-1]}"),
    ], DOCS)
    assert {(r.doc_id, r.item_id, r.same_values) for r in decontamination.leaked_items(docs, items).collect()} >= {(1, 1, False), (2, 2, False), (3, 3, True)}


def test_archives_restore_every_page(spark, scratch):
    # Pages made up for the test.
    pages = [(1, "http://a/b c\r\nX: y", "<p>é</p>" * 50), (2, None, "<p>é</p>" * 50), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1" * 200_000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}/warc")
    records = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), records[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload is None if page_id == 2 else bytes(row.payload) == payload
    assert [(k, r.refers_to) for k, r in records.items() if r.record_type == "revisit"] == [(2, 1)]
    for entry in index.collect():
        assert (entry.frame_start, entry.frame_bytes) in warc.seek_table(entry.bundle)
        assert warc.read_record(entry)[0] == entry.page_id


def test_archives_hold_every_version_of_a_page(spark, scratch):
    # Pages made up for the test.
    first, second = "<p>first</p>" * 20, "<p>second</p>" * 20
    pages = spark.createDataFrame([(1, "u", first), (2, "v", first), (2, "v", second)], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, f"file://{scratch}/warc")).collect()
    found = {(r.page_id, r.refers_to, r.payload and bytes(r.payload).decode()) for r in records}
    assert len(records) == 3 and found == {(1, None, first), (2, 1, None), (2, None, second)}


def test_conversations_are_restored(spark):
    # Turns made up for the test; some hold what marks turns in the format.
    turns = [(1, 0, "user", "hi <|end|>\n<|turn|>"), (1, 1, "user", r"<\|text|> <\\|"), (1, 2, "assistant", "a<"), (1, 3, "assistant", "|b <|next|>"), (2, None, None, None), (2, 1, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    found = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    assert [tuple(t) for t in found[1].turns] == [t[2:] for t in turns[:4]]
    assert found[1].trained == ["a<", "|b <|next|>"] and found[1].formatted.count("<|turn|>") == 2
    assert [tuple(t) for t in found[2].turns] == [("", ""), ("assistant", "")]
    plan = chat.conversation_digests(rows)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_languages_on_held_out_texts(spark):
    sounds = {"aa": ["ka", "ti", "no"], "bb": ["schr", "ung", "ei"], "cc": ["ção", "lh", "ou"]}
    text = lambda lang, seed: " ".join("".join(random.Random(seed * 100 + k).choices(sounds[lang], k=3)) for k in range(12))
    labelled = spark.createDataFrame([(k, text(lang, k), lang) for k in range(60) for lang in sounds] + [(-1, None, "aa"), (-2, "x", None)], DOCS + ", lang string")
    model = language.fit_languages(labelled)
    held_out = [(k, text(lang, k), lang) for k in range(100, 120) for lang in sounds]
    assert model.predict([t for _, t, _ in held_out])[0] == [lang for _, _, lang in held_out]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%"), (4, text("bb", 500) * 20_000)], DOCS)
    rows = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()}
    assert rows[1] == rows[2] == rows[3] == ("und", 0) and rows[4][0] == "bb"
    assert language.fit_languages(labelled.limit(0)).predict(["text"])[0] == ["und"]


def test_toxicity_on_held_out_texts(spark):
    bad = ["vile", "rotten", "nasty"]
    text = lambda k, toxic: words(k, 80) + "".join(f" {w}" for w in random.Random(k).choices(bad, k=4 if toxic else 0))
    rows = [(k, text(k, k % 5 == 0), int(k % 5 == 0)) for k in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k % 3], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[k].score >= 0.7) == bool(y) for k, _, y in rows)
    assert all(e.label == 1 and e.example % 5 == 0 for e in scored[0].evidence[:5])
    assert scored[900].evidence == [] and 0 <= scored[901].score <= 1
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score("any text")[0] == 0


def test_neighbours_match_brute_force():
    pick = np.random.default_rng(2)
    dense = pick.random((500, 40)) * (pick.random((500, 40)) < 0.2)
    dense[100:130] = dense[7]
    vectors = [{int(t): float(row[t]) for t in np.flatnonzero(row)} for row in dense]
    index = toxicity.BlockMaxIndex(vectors, 40)
    for row, vector in zip(dense, vectors, strict=True):
        scores = np.round(dense @ row, 9)
        expected = [i for i in np.lexsort((np.arange(500), -scores))[:12] if scores[i] > 0]
        assert index.nearest(vector, 12)[0].tolist() == expected
