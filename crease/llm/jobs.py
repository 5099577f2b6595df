"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (decontaminate, language_id, line_dedup, minhash, packing, quality_classifier, quality_rules,
                        repeats, simhash, token_alignment, token_counts, url_filter, vector_codes)
from crease.llm.common import read_table, staged


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it and the rule that rejected the others."""
    docs = read_table(spark, folder, "documents")
    decisions = quality_rules.fit_rules(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), decisions).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule",
        "n_upper", "n_flagged")


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_dedup.remove_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "n_removed", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.fingerprint_text().alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and whether it counts as contaminated."""
    marked = decontaminate.mark_contaminated(read_table(spark, folder, "documents").select("doc_id", "text"),
                                             read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 2,048 words."""
    return packing.pack_documents(packing.packing_input(read_table(spark, folder, "documents")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page URLs are blocked, by rule or, where none fits, by trees trained on hosts with telling names."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.seed_labels(pages))
    return url_filter.judge(pages, model).select("page_id", "host", "path", "rule", "verdict", "block_score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, learned from overlapping rough labellers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scorer = quality_classifier.fit(docs, read_table(spark, folder, "labels"))
    return quality_classifier.classify(docs, scorer).select("doc_id", "score", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether it is longer than a context of 512."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of what is left."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document among those that share four fifths of their shingles; the first of a group is kept."""
    groups = minhash.near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, what the coding loses on it and on all vectors of its label, and the codebooks' digest."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = staged(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(sha256(books.decimals().encode()).hexdigest()).alias("codebooks_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer go together in every document."""
    return token_alignment.align_documents(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
