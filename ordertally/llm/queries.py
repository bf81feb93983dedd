"""The text operators applied to whole stored tables, with their production settings.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.alignment import align_tokens, link_counts, rate_links
from ordertally.llm.common import held_out, read_table
from ordertally.llm.decontamination import leaked_items
from ordertally.llm.jaccard import similar_texts
from ordertally.llm.language import fit_languages, identify_languages
from ordertally.llm.line_dedup import drop_repeated_lines
from ordertally.llm.signatures import rank_documents
from ordertally.llm.tokenization import decode_tokens, encode_texts, token_count
from ordertally.llm.toxicity import fit_toxicity, score_toxicity
from ordertally.llm.warc import read_archives, write_archives
from ordertally.session import materialize, scratch_path

#: Documents with at least this probability of being toxic count as toxic.
TOXIC_FROM = 0.7


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document and decode it again; give the token count and digests of both forms."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = read_table(spark, tables, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(texts, vocabulary).drop("text"), vocabulary)
    return decoded.select("doc_id", token_count().alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language with a model learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop lines that at least five documents share from all but one of them; give counts and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model learned from two thirds of the labelled ones."""
    docs, out = read_table(spark, tables, "documents"), held_out("doc_id", 3, 1)
    model = fit_toxicity(docs, read_table(spark, tables, "labels").where(~out))
    scored = score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", out.alias("held_out"), "toxicity.*")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page in WARC bundles in the shared working folder, then read all records back."""
    index = write_archives(read_table(spark, tables, "pages"), scratch_path(spark, "warc"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """List the benchmark items that each document contains, also with other numbers and names."""
    return leaked_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def documents_by_shared_shingles(spark: SparkSession, tables: str) -> DataFrame:
    """Count every document's shingles and name the group of documents that share most of theirs."""
    return similar_texts(read_table(spark, tables, "documents"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Align two tokenizers over every document, and rate each document's links by how common their pairs of tokens are."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    groups = F.col("alignment.groups")
    counts = F.when(groups == "", 0).otherwise(F.length(groups) - F.length(F.replace(groups, F.lit(";"))) + 1).cast("long")
    kept = aligned.select(
        "doc_id", "alignment.n_a", "alignment.n_b", counts.alias("n_groups"), F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"), "alignment.links",
    )
    stored = materialize(kept, "aligned-tokens")
    rated = rate_links(stored, link_counts(stored))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "rated.n_links", "rated.n_best", "rated.count_sum", "groups_sha256")


def documents_for_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all documents for every benchmark item and give the ten best."""
    found = rank_documents(read_table(spark, tables, "benchmark"), read_table(spark, tables, "documents"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
