"""Removal of runs of lines that repeat across a corpus, found by hashes of short runs.

A run counts from ``LEAST_LINES`` lines or ``LEAST_WORDS`` words on, and the
shortest runs that do have a hash. The place that holds a hash first in the
corpus keeps its lines; at every other place they go. A longer run goes as the
short ones that it is made of, wherever each of them came first. A text too
short for any run is compared as a whole with other such texts. Lines that hold
only white space are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roastlab.llm.scratch import Scratch
from roastlab.llm.texts import document_key, rewrite_texts, utf8

# A repeated run is removed if it has so many lines, or so many words in fewer lines.
LEAST_LINES = 3
LEAST_WORDS = 20


def line_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and words of the lines that aren't blank, without the white space around them."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    words = (len(line.split(None, LEAST_WORDS)) for line in lines)  # more words than that make no difference
    return np.fromiter(map(xxh64_intdigest, lines), np.uint64, len(lines)), np.fromiter(words, np.int64, len(lines))


def shortest_runs(lines: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and end of the shortest runs that count as repeats if they occur again.

    Left out are runs that still count without their first line and without
    their last one, as those two shorter runs cover them.
    """
    hashes, before = np.zeros(len(lines), np.uint64), np.r_[0, np.cumsum(words)]
    counts = np.zeros(len(lines) + 1, bool)
    found = []
    for size in range(1, min(LEAST_LINES, len(lines)) + 1):
        n = len(lines) - size + 1
        hashes = (hashes[:n] ^ lines[size - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        covered = counts[:-1] & counts[1:]
        counts = (before[size:] - before[:-size] >= LEAST_WORDS) | (size == LEAST_LINES)
        first = np.flatnonzero(counts & ~covered)
        found.append((hashes[first], first, first + size))
    if len(lines) and not counts.any():
        found.append((~hashes, np.zeros(1, np.int64), np.array([len(lines)])))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (lines, words, words)


def _run_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            hashes, first, end = shortest_runs(*line_hashes(text))
            if len(hashes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), key, np.int64)), pa.array(first), pa.array(end)],
                    ["hash", "key", "first", "end"],
                )


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(key, runs)``: for each document, the stretches of lines that match an earlier place.

    Earlier is a smaller id, or the same document further up. Stretches count
    lines that aren't blank, as (first, end); they may touch or overlap.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    texts = docs.select(document_key(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    runs = scratch.keep(texts.mapInArrow(_run_hashes, "hash long, key long, first long, end long"))
    kept = scratch.keep(
        runs.groupBy("hash").agg(F.min(F.struct("key", "first")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select("hash", "kept")
    )
    return (
        runs.join(kept, "hash").where("(key, first) <> (kept.key, kept.first)")
        .groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    )


def _cut(text: bytes, runs: pa.Scalar) -> tuple[bytes, int]:
    """Drop the lines of the runs; returns the text and how many lines went."""
    lines = text.split(b"\n")
    gone = {line for run in runs.as_py() for line in range(run["first"], run["end"])}
    kept, at = [], 0
    for line in lines:
        if not line.strip():
            kept.append(line)
            continue
        if at not in gone:
            kept.append(line)
        at += 1
    return (b"\n".join(kept) if gone else text), len(gone)


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counts: bool = False
) -> DataFrame:
    """Delete runs of lines that occur earlier in the corpus.

    Runs of ``LEAST_LINES`` or more lines go, those of ``LEAST_WORDS`` or more
    words in fewer lines, and shorter texts that copy a whole earlier text.
    All rows and columns stay; with ``counts``, ``n_lines`` (not blank) and
    ``n_removed`` are added, or replaced if there are such columns. Null texts
    stay null; a text whose lines all go becomes empty or keeps its blank
    lines. Rows with the same id and text keep the same lines.
    """
    return rewrite_texts(
        docs, repeated_lines(docs, id_column, text_column), id_column, text_column, _cut,
        lambda text: sum(map(bool, map(bytes.strip, text.split(b"\n")))), ("n_lines", "n_removed") if counts else None,
    )
