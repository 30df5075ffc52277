"""Near-duplicate documents by SimHash, found by meet-in-the-middle ball hashing.

A document's fingerprint holds the majority bit of the 64-bit hashes of its
word shingles. Two fingerprints that differ in at most ``2 r`` bits have a
common variant within ``r`` bits of each, so every distinct fingerprint is
sent to all its variants within ``r`` bits and meets its partners there. A
variant can receive only as many distinct fingerprints as it has variants
itself (65 for two bits), so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roastlab.llm.components import connected_components
from roastlab.llm.scratch import Scratch
from roastlab.llm.texts import utf8

HASH_SEED = 42
_CHUNK = 65_536


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; zero without words.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)] if words else []), min(len(words), 1)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, total, _CHUNK):
        part = np.fromiter(islice(hashes, _CHUNK), np.uint64, min(_CHUNK, total - start))
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def simhash_fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``(id, fingerprint)`` of every document, the fingerprint as a long."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string")).mapInArrow(
        prints, f"id {kind}, fingerprint long"
    )


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Around each shared variant every fingerprint is linked to the smallest one
    there, which is within ``max_bits`` as both are within half of it.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that both halves of the distance are equal")
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = (
        prints.select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask").cast("long")).alias("variant"))
    )
    met = variants.selectExpr("fingerprint AS a", "min(fingerprint) OVER (PARTITION BY variant) AS b")
    return met.where("a <> b").distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def simhash_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_column``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group. Texts that are
    null, empty or without words have fingerprint zero and are linked like any
    other. A null id never names a group unless all ids of the group are null;
    repeated rows stay repeated. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(simhash_fingerprints(docs, id_column, text_column, shingle_words))
    groups = scratch.keep(connected_components(linked_fingerprints(prints, max_bits), scratch))
    labelled = scratch.keep(
        prints.join(groups, prints.fingerprint == groups.node, "left").select(
            "id", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    smallest = scratch.keep(labelled.groupBy("component").agg(F.min("id").alias("component_id")))
    return labelled.join(smallest, "component").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_per_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Rows with a null id stay. Of rows that repeat an id and its text one stays.
    """
    found = simhash_near_duplicates(docs, id_column, text_column, shingle_words, max_bits)
    copies = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    kept = docs.join(copies, id_column, "left_anti").select(docs.columns)
    repeated = found.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.count("*").alias("rows")).where("rows > 1").select(id_column)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column, text_column])
    return kept.join(repeated, id_column, "left_anti").unionByName(once)
