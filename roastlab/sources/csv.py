"""CSV sources and sinks with exact text round trips.

Writing: a field holding a comma, quote or line break is quoted with inner
quotes doubled; NULL is an unquoted empty field and the empty string is
``""``; white space is kept. Reading: columns are bound by position to the
fixed all-text column list; an unquoted empty field is NULL and a quoted
empty field is the empty string (the reader's NULL marker is a fresh random
text for each read, so no field is mistaken for it). A row with the wrong
number of fields fails the read. Many tasks read one file at once, although
quoted fields may hold line breaks; see ``csv_records``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roastlab.schemas import raw_schema
from roastlab.sources import files
from roastlab.sources.csv_records import read_records

CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file, or a folder of files, by position into the columns of a DDL schema.

    A missing path fails at once; a row with the wrong number of fields fails
    the first action that reads it.
    """
    options = {"escape": '"', "quote": '"', "mode": "FAILFAST", "nullValue": f"null-{uuid.uuid4().hex}"}
    return read_records(spark, path).select(F.from_csv("record", schema, options).alias("row")).select("row.*")


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source CSV file (or folder of files) of raw table ``table`` as all-text columns."""
    return read_csv(spark, path, ", ".join(f"{c.name} string" for c in raw_schema(table)))


def write_csv(df: DataFrame, path: str, order: list[str] | None = None) -> int:
    """Write ``df`` as one UTF-8 CSV file with a header, and return the number of its data rows.

    Many tasks sort the rows by the ``order`` columns, turn them into text and,
    in a folder of a file system that all executors mount, each write their
    lines to their own place in the file. Other storage can't be written at a
    place, so there one task puts the finished lines together. The file takes
    its name when it is complete, replacing an earlier one in the same step.
    """
    spark, count = df.sparkSession, Observation()
    line = F.to_csv(F.struct(*df.columns), CSV_WRITE_OPTIONS).alias("line")
    lines = (df.orderBy(*order) if order else df).select(F.monotonically_increasing_id().alias("place"), line)
    if files.is_mounted(spark, path):
        parts = f"{path}-{uuid.uuid4().hex}"
        lines.select("line").observe(count, F.count(F.lit(1)).alias("lines")).write.text(parts)
        files.join_parts(spark, parts, f"{','.join(df.columns)}\n".encode(), path)
        files.remove_own(spark, parts)
        return count.get["lines"]
    header = spark.createDataFrame([(-1, ",".join(df.columns))], lines.schema)
    parts = f"{path}-{uuid.uuid4().hex}"
    whole = lines.union(header).repartition(1).sortWithinPartitions("place").select("line")
    whole.observe(count, F.count(F.lit(1)).alias("lines")).write.text(parts)
    files.replace_file(spark, files.only_part(spark, parts), path)
    files.remove_own(spark, parts)
    return count.get["lines"] - 1
