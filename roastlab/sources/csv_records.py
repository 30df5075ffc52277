"""Splits CSV files into records in parallel, also inside a single large file.

A line break ends a record only outside quotes, so a task that starts reading in
the middle of a file can't tell by itself which breaks do. Every quote, a doubled
one twice, flips between outside and inside; hence the number of quotes before a
block of the file tells how the block begins. One pass counts the quotes of each
block, and a running sum per file gives every block its start. A second pass then
joins the lines of each record, block by block. Records that reach over the end
of a block are rare; their pieces alone are shuffled to be put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# Pieces of a block's text: a record that lies within it, the rest of one that
# began in an earlier block, and the begin of one that goes on in the next.
_RECORD, _REST, _BEGIN = range(3)

_NO_LINES = pa.array([], pa.large_string())
_PIECE = "block long, kind int, piece int, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, start, block, line)``: every line, with the file and the place in it where its block starts."""
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return spark.read.option("lineSep", "\n").text(path).select(
        file.alias("file"), start.alias("start"), F.xxhash64(file, start).alias("block"), F.col("value").alias("line"))


def _blocks(lines: DataFrame) -> list[Row]:
    """``(file, start, block, inside, open)``: whether each block begins and ends inside quotes.

    One row per block of input, by default of 128 MB, comes to the driver.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file", "start", "block").agg(F.sum(quotes).alias("quotes"))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("start"))
    rows = counted.select(
        "file", "start", "block", ((so_far - F.col("quotes")) % 2 == 1).alias("inside"), (so_far % 2 == 1).alias("open")
    ).orderBy("file", "start").collect()
    for row, following in zip(rows, [*rows[1:], None], strict=True):
        if row.open and (following is None or following.file != row.file):
            raise ValueError(f"{row.file}: a quoted field is never closed")
    return rows


def _cut_records(begins_inside: dict[int, bool], headers: set[int], kinds: set[int]):
    """Turn ``(block, line)`` rows, in file order, into the pieces of the wanted kinds."""

    def pieces(block: int, kind: int, number: int, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        if kind in kinds and len(texts):
            if kind != _RECORD:
                texts = pa.array(["\n".join(texts.to_pylist())])
            same = [pa.array(np.full(len(texts), v), t) for v, t in ((block, pa.int64()), (kind, pa.int32()), (number, pa.int32()))]
            yield pa.RecordBatch.from_arrays([*same, texts.cast(pa.string())], ["block", "kind", "piece", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number, inside, header = None, 0, False, False
        held = _NO_LINES  # of a record that is still open
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(edges, edges[1:], strict=False):
                if start == end:
                    continue
                if blocks[start] != block:
                    yield from pieces(block, _BEGIN, number, held)
                    block, number, held = int(blocks[start]), 0, _NO_LINES
                    if block not in begins_inside:
                        raise RuntimeError("the files are cut into other blocks than when they were opened; open them again")
                    inside, header = begins_inside[block], block in headers
                lines = pa.concat_arrays([held, batch.column("line").slice(start, end - start).cast(pa.large_string())])
                quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside
                begins = np.flatnonzero(np.r_[inside, quotes[:-1]] % 2 == 0)
                still_open = quotes[-1] % 2 == 1
                rest = begins[0] if len(begins) else len(lines)
                whole = begins[-1] if still_open and len(begins) else len(lines)
                yield from pieces(block, _REST, number, lines[:rest])
                ends = np.r_[begins[begins < whole], whole]
                records = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), lines), pa.scalar("\n", pa.large_string()))
                if header and len(records):
                    records, header = records[1:], False
                yield from pieces(block, _RECORD, number, records)
                held, inside, number = lines[whole:], bool(still_open and not len(begins)), number + 1
        yield from pieces(block, _BEGIN, number, held)

    return cut


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record)``: the text of every record but the headers, of a CSV file or a folder of such files.

    Records end with a line feed, which a carriage return may precede. Blank
    lines between records are skipped. A quoted field that is never closed
    fails the read at once.
    """
    lines = _lines(spark, path)
    blocks = _blocks(lines)
    inside, headers = {b.block: b.inside for b in blocks}, {b.block for b in blocks if b.start == 0}
    rows = lines.select("block", "line")
    records = rows.mapInArrow(_cut_records(inside, headers, {_RECORD}), _PIECE).select("text")
    if broken := [(b.block, b.file, b.start) for b in blocks if b.inside or b.open]:
        # broadcast: at most one row for each block of input
        ends = F.broadcast(spark.createDataFrame(broken, "block long, file string, start long"))
        found = rows.join(ends, "block", "left_semi").mapInArrow(_cut_records(inside, headers, {_REST, _BEGIN}), _PIECE)
        order = ["start", "kind", "piece"]
        number = F.count_if(F.col("kind") == _BEGIN).over(Window.partitionBy("file").orderBy(*order))
        joined = found.join(ends, "block").withColumn("number", number).groupBy("file", "number").agg(
            F.array_sort(F.collect_list(F.struct(*order, "text"))).alias("pieces"))
        records = records.union(joined.select(F.array_join("pieces.text", "\n")))
    ended = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return records.select(ended.alias("record")).where("record <> ''")
