"""Prepares a corpus for language-model training, from documents to packed sequences.

``documents.parquet`` has the columns doc_id, text, lang, source and n_chars.
Each stage works on what the one before it kept, stored as Parquet in between,
so a stage that fails or loses executors starts from stored rows. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastlab.llm import language_id, line_dedup, packing, simhash_dedup, substring_dedup
from roastlab.llm.scratch import Scratch


def _measured(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length that the text has now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a main language, as learned from the labelled ones."""
    return language_id.keep_identified(docs, language_id.fit(docs.where(~language_id.held_out())))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier in the corpus."""
    return _measured(line_dedup.remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; texts without words, whose lines all occur earlier, go."""
    return simhash_dedup.keep_one_per_group(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus."""
    return _measured(substring_dedup.remove_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``; returns the packed sequences."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    earlier = None
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if earlier is not None:
            scratch.drop(earlier)
        earlier = docs
    return docs
