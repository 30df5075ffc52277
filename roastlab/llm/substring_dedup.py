"""Removal of passages that repeat across a corpus, by Rabin-Karp window hashes.

Every window of ``width`` consecutive words gets a rolling hash. Each task
first finds the repeats inside its own batch of documents, then sends each
distinct hash once, with the place where the batch first holds it, to the task
that owns the hash's range. There the earliest place in the corpus is known,
and all others are repeats. A passage shared by a third of the corpus thus
costs one entry per batch, not one per document. What is found goes back in
blocks as well, to the tasks that own the documents' ids.

Hashes have 64 bits and are not compared word by word afterwards: among ``n``
distinct windows about ``n`` squared over 2**65 pairs agree by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roastlab.llm.texts import by_size, document_key, rewrite_texts, utf8

WINDOW_WORDS = 20
# Text whose window hashes one task gathers, and text hashed at a time.
RANGE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_NO_HASHES = np.zeros(0, np.uint64)
_BLOCK = "range int, hashes binary, ids binary, counts binary, starts binary"


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of each run of ``width`` word hashes."""
    n = max(len(word_hashes) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        out *= _BASE
        out += word_hashes[i : i + n]
    return out


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: small or slowly growing numbers then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _block_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.int32()] + [pa.binary()] * 4
    names = ["range", "hashes", "ids", "counts", "starts"]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


def _block(owner: int, hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple:
    """One row for windows in document order; each document's id is written once."""
    new = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    counts = np.diff(np.r_[new, len(ids)]).astype(np.int32)
    return owner, hashes.tobytes(), ids[new].tobytes(), _planes(counts), _planes(starts)


def _hash_documents(width: int, ranges: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text", BATCH_BYTES):
                rows = _batch_blocks(batch)
                yield from _block_table(rows).to_batches()

    def _batch_blocks(batch: pa.RecordBatch) -> list[tuple]:
        doc_ids = batch.column("id").to_numpy(zero_copy_only=False)
        texts = utf8(batch.column("text"))
        hashes, ids, starts = [], [], []
        for row in np.argsort(doc_ids, kind="stable"):
            words = texts[row].split()
            if len(words) >= width:
                found = window_hashes(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), width)
                hashes.append(found)
                ids.append(np.full(len(found), doc_ids[row]))
                starts.append(np.arange(len(found), dtype=np.int32))
        if not hashes:
            return []
        h, i, s = map(np.concatenate, (hashes, ids, starts))
        _, first, which = np.unique(h, return_index=True, return_inverse=True)
        # a repeated row has the same id and start as its first copy, so it isn't a repeat
        first_of = first[which]
        repeat = (i != i[first_of]) | (s != s[first_of])
        rows = []
        if repeat.any():
            i_again, s_again = i[repeat], s[repeat]
            rows.append(_block(int(h[0] % np.uint64(ranges)), _NO_HASHES, i_again, s_again))
        first.sort()
        h, i, s = h[first], i[first], s[first]
        owner = h % np.uint64(ranges)
        order = np.argsort(owner, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            rows.append(_block(int(owner[part[0]]), h[part], i[part], s[part]))
        return rows

    return blocks


def _places(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of all blocks, the end of each one's windows among all windows, and where these start."""
    ids, counts, starts = (blocks[c].to_pylist() for c in ("ids", "counts", "starts"))
    ends = np.cumsum(np.concatenate([_from_planes(n, np.int32) for n in counts]), dtype=np.int64)
    return np.frombuffer(b"".join(ids), np.int64), ends, np.concatenate([_from_planes(s, np.int32) for s in starts])


def _repeats_in_range(ranges: int):
    """Windows of one hash range that also start earlier in another batch, and those already found."""

    def repeats(blocks: pa.Table) -> pa.Table:
        known = pc.equal(pc.binary_length(blocks["hashes"]), 0)
        found = []
        if (old := blocks.filter(known)).num_rows:
            ids, ends, starts = _places(old)
            found.append((np.repeat(ids, np.diff(ends, prepend=0)), starts))
        if (new := blocks.filter(pc.invert(known))).num_rows:
            ids, ends, starts = _places(new)
            hashes = np.frombuffer(b"".join(new["hashes"].to_pylist()), np.uint64)
            order = np.argsort(hashes)
            same = np.diff(hashes[order]) == 0
            shared = order[np.r_[False, same] | np.r_[same, False]]
            h, i, s = hashes[shared], ids[np.searchsorted(ends, shared, "right")], starts[shared]
            order = np.lexsort((s, i, h))
            h, i, s = h[order], i[order], s[order]
            first = np.r_[True, np.diff(h) != 0][: len(h)]
            first_of = np.flatnonzero(first)[np.cumsum(first) - 1]
            repeat = (i != i[first_of]) | (s != s[first_of])
            found.append((i[repeat], s[repeat]))
        i, s = map(np.concatenate, zip(*found, strict=True))
        owner = (i.astype(np.uint64) * _BASE >> np.uint64(32)) % np.uint64(ranges)
        order = np.lexsort((i, owner))
        parts = np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []
        return _block_table([_block(int(owner[p[0]]), _NO_HASHES, i[p], s[p]) for p in parts])

    return repeats


def _starts_by_document(blocks: pa.Table) -> pa.Table:
    """The repeated windows of each document of one id range, from all hash ranges."""
    ids, ends, starts = _places(blocks)
    ids = np.repeat(ids, np.diff(ends, prepend=0))
    order = np.lexsort((starts, ids))
    first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(ids)], pa.int32()), pa.array(starts[order], pa.int32()))
    return pa.table({"id": pa.array(ids[order][first], pa.int64()), "starts": lists})


def repeated_window_starts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """``(id, starts)``: where the windows start, in words, that also start earlier in the corpus.

    Only documents with such windows are listed. A null id counts as the smallest.
    """
    texts = docs.select(document_key(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    return (
        texts.mapInArrow(_hash_documents(width, ranges), _BLOCK)
        .groupBy("range").applyInArrow(_repeats_in_range(ranges), _BLOCK)
        .groupBy("range").applyInArrow(_starts_by_document, "id long, starts array<int>")
    )


def covered_words(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge windows into maximal intervals ``(first word, word after the last)``."""
    starts = np.unique(starts)
    new = np.flatnonzero(np.r_[True, np.diff(starts) > width])
    return list(zip(starts[new].tolist(), (starts[np.r_[new[1:], len(starts)] - 1] + width).tolist(), strict=True))


def _without(text: bytes, intervals: list[tuple[int, int]]) -> bytes:
    """The text without the words of the intervals and the white space after each."""
    begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, end in intervals:
        kept.append(text[at : begins[first]])
        at = begins[end]
    return b"".join([*kept, text[at:]])


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = WINDOW_WORDS,
    counts: bool = False,
) -> DataFrame:
    """Cut out of each text the passages that occur earlier in the corpus.

    A word goes if a window of ``width`` words that covers it also starts
    earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the input texts. The rest of a text keeps its white
    space. All rows and columns stay; with ``counts``, columns ``n_words`` and
    ``n_removed`` are added, or replaced if there are such.

    Null texts stay null and have no words. Rows with the same id and text are
    copies of one document and keep the same words. Ids should name one text.
    """
    def cut(text: bytes, starts: pa.Scalar) -> tuple[bytes, int]:
        intervals = covered_words(np.asarray(starts.values), width)
        return _without(text, intervals), sum(end - first for first, end in intervals)

    found = repeated_window_starts(docs, id_column, text_column, width)
    return rewrite_texts(
        docs, found, id_column, text_column, cut, lambda text: len(text.split()), ("n_words", "n_removed") if counts else None
    )
