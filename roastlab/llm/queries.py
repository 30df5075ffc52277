"""Runnable jobs: each takes a Spark session and the folder that holds the
tables as ``<table>.parquet``, and returns the job's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastlab.llm import (
    byte_bpe,
    embedding_dedup,
    html_text,
    language_id,
    line_dedup,
    packing,
    phrases,
    quality_rules,
    simhash_dedup,
    substring_dedup,
    token_counts,
)

# Tokens that one training context holds.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of the kept words."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    cut = substring_dedup.remove_repeated_passages(docs, counts=True)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near copies it belongs to."""
    return simhash_dedup.simhash_near_duplicates(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its predicted language, learned from the labelled documents that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    model = language_id.fit(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "spans")


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its tokens, and a digest of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.encode(_table(spark, source_dir, "documents"), ranks, decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its size, its number of tokens, and whether it is too long for one training context.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counted = token_counts.count_tokens(_table(spark, source_dir, "documents").select("doc_id", "text"), file.read())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences packed from all documents, without near copies or one source twice in a sequence."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "source", F.xxhash64("doc_id", "text").alias("row"))
    found = simhash_dedup.simhash_near_duplicates(docs, "row").groupBy("row").agg(F.min("component_id").alias("component_id"))
    # texts without words have one fingerprint, but take no space and so conflict with nothing
    group = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("component_id"))
    return packing.pack_documents(docs.join(found, "row", "left").withColumn("near_copies", group), group_column="near_copies")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its text without runs of lines that occur earlier, and how many lines went."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, counts=True).select("doc_id", "n_lines", "n_removed", "text")


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector: its near copies of the same label, and the first vector of their group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: quality measures, and whether the rules certified on the labels keep it."""
    return quality_rules.apply_quality_rules(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per web page: its visible text."""
    return html_text.extract_text(_table(spark, source_dir, "pages"))


def set_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return phrases.collocations(_table(spark, source_dir, "documents"))
