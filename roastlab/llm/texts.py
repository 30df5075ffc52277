"""Helpers for tasks that read texts from Arrow batches, and for column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of bytes other than ASCII white space (space, tab, \n, \v,
# \f, \r), which is what bytes.split() returns for UTF-8 text.


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8; null reads as the empty text."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def by_size(batch: pa.RecordBatch, text_column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``most_bytes`` of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_pylist()
    start = held = 0
    for row, length in enumerate(lengths):
        if row > start and held + length > most_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def document_key(id_column: str) -> Column:
    """The id as a long that is never null; a null id counts as the smallest."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))


def rewrite_texts(
    docs: DataFrame,
    changes: DataFrame,
    id_column: str,
    text_column: str,
    rewrite: Callable[[bytes, pa.Scalar], tuple[bytes, int]],
    count: Callable[[bytes], int],
    count_columns: tuple[str, str] | None,
) -> DataFrame:
    """Apply ``changes``, rows of (key, change) with a ``document_key``, to the texts they name.

    ``rewrite`` returns the new text and how many units it took out. All rows
    and columns of ``docs`` stay. ``count_columns`` names two columns to add,
    or to replace: the units that ``count`` finds in the input text, and those
    taken out.
    """
    if count_columns:
        docs = docs.drop(*count_columns)
    key, change = unused(docs, "change_key", "change")
    joined = docs.withColumn(key, document_key(id_column)).join(changes.toDF(key, change), key, "left").select(*docs.columns, change)
    place = docs.columns.index(text_column)
    schema = T.StructType(list(docs.schema.fields))
    for name in count_columns or ():
        schema.add(name, "long")

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *arrays, found = batch.columns
            texts, removed = arrays[place].cast(pa.large_binary()).to_pylist(), [0] * batch.num_rows
            for row in pc.indices_nonzero(found.is_valid()).to_pylist():
                texts[row], removed[row] = rewrite(texts[row], found[row])
            if count_columns:
                left = (count(t or b"") for t in texts)
                arrays += [pa.array(map(sum, zip(left, removed, strict=True)), pa.int64()), pa.array(removed, pa.int64())]
            arrays[place] = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(arrays[place].type)
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return joined.mapInArrow(rewritten, schema)
