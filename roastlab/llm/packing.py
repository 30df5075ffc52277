"""Packing of documents into training sequences by conflict-constrained best fit.

Documents are dealt at random into shards small enough for one task each. A
shard packs its longest documents first, each into the bin whose free space it
fills most tightly, provided that the bin holds no document of the same source
or of the same group of copies. Bins are kept in order of free space and carry
a bitmap of their sources and groups, so the search goes from the tightest bin
upwards until one is compatible.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.llm.texts import utf8

SEQUENCE_WORDS = 1024
SEPARATOR = "\n\n"
# Text that one shard holds; more text makes more shards, not larger ones.
SHARD_BYTES = 4 << 20

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def best_fit(lengths: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """The bin of each item. Items whose ``conflicts`` bitmaps share a bit never share a bin."""
    bins: list[int] = []  # each bin's bitmap
    free: list[tuple[int, int]] = []  # (space left, bin), in order
    out = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(free, (lengths[item], 0))
        while at < len(free) and bins[free[at][1]] & conflicts[item]:
            at += 1
        if at < len(free):
            space, place = free.pop(at)
        else:
            space, place = capacity, len(bins)
            bins.append(0)
        bins[place] |= conflicts[item]
        insort(free, (space - lengths[item], place))
        out[item] = place
    return out


def _bitmaps(*labels: list) -> list[int]:
    """A bit for every label that several items share; null labels conflict with nothing."""
    out, bit = [0] * len(labels[0]), 1
    for column in labels:
        bits = {}
        for label, n in Counter(column).items():
            if label is not None and n > 1:
                bits[label], bit = bit, bit << 1
        out = [have | bits.get(label, 0) for have, label in zip(out, column, strict=True)]
    return out


def _pieces(text: bytes, capacity: int) -> list[tuple[int, int, bytes]]:
    """Cut a text into (first word, words, text) of at most ``capacity`` words."""
    n = len(text.split())
    if n <= capacity:
        return [(0, n, text)]
    begins = [m.start() for m in _WORD.finditer(text)]
    cuts = [0, *(begins[i] for i in range(capacity, n, capacity)), len(text)]
    return [
        (k * capacity, min(capacity, n - k * capacity), text[a:b])
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    group_column: str | None = None,
) -> DataFrame:
    """Pack texts into sequences of at most ``capacity`` words.

    ``group_column`` names groups of copies that must not meet in a sequence;
    without it, equal texts are such a group. Longer texts are cut into full
    sequences and a rest. Returns one row per sequence: ``sequence_id``,
    ``n_words``, ``doc_ids``, ``pieces`` (doc_id, first_word, n_words, in the
    order of the text) and ``text``, the pieces with a blank line between.

    Every row with words is packed, repeated rows each time. Null texts and
    others without words take no space and conflict with nothing: they join a
    sequence of their shard, and never make one of their own. Null sources and
    groups conflict with nothing.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    shards = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // SHARD_BYTES
    group = F.col(group_column).cast("string") if group_column else F.when(text != "", F.xxhash64(text)).cast("string")
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_column), text), F.lit(shards)).alias("shard"),
        F.col(id_column).cast("long").alias("id"), text.alias("text"),
        F.col(source_column).cast("string").alias("source"), group.alias("group"),
    )

    def pack(shard: pa.Table) -> pa.Table:
        rows = sorted(
            zip(*(shard[c].to_pylist() for c in ("id", "source", "group")), utf8(shard["text"].combine_chunks()), strict=True),
            key=lambda row: (row[0] is None, row[0] or 0, row[3]),
        )
        items = [(doc, source, copies, *piece) for doc, source, copies, text in rows for piece in _pieces(text, capacity)]
        conflicts = _bitmaps(*([x[k] if x[4] else None for x in items] for k in (1, 2)))
        places = best_fit([x[4] for x in items], conflicts, capacity)
        held: dict[int, list] = {}
        for item, place in zip(items, places, strict=True):
            held.setdefault(place, []).append(item)
        base = shard["shard"][0].as_py() << 32
        return pa.Table.from_pylist(
            [
                {
                    "sequence_id": base | place,
                    "n_words": sum(x[4] for x in inside),
                    "doc_ids": [x[0] for x in inside],
                    "pieces": [{"doc_id": x[0], "first_word": x[3], "n_words": x[4]} for x in inside],
                    "text": SEPARATOR.join(x[5].decode() for x in inside if x[4]),
                }
                for place, inside in held.items() if any(x[4] for x in inside)
            ],
            schema=_SEQUENCES,
        )

    return dealt.groupBy("shard").applyInArrow(
        pack, "sequence_id long, n_words long, doc_ids array<long>,"
        " pieces array<struct<doc_id long, first_word long, n_words long>>, text string"
    )


_SEQUENCES = pa.schema([
    ("sequence_id", pa.int64()),
    ("n_words", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
    ("text", pa.string()),
])
