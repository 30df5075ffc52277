"""Files cut into very small blocks, so that many records reach over the end of one."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from roastlab.sources import files
from roastlab.sources.csv import read_csv, write_csv

SCHEMA = "a string, b string, c string"


@pytest.fixture()
def small_blocks(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def random_rows(seed: int, n: int) -> list[tuple]:
    """Made-up fields full of quotes, commas and line breaks; some hold many lines."""
    rng = random.Random(seed)
    bits = ["x", '"', ",", "\n", "\r\n", " ", "é", '""', "\\", "plain text", "\n" * 40, "l1\nl2," * 30]
    field = lambda: rng.choice([None, "", "".join(rng.choices(bits, [9, 2, 2, 2, 1, 3, 2, 1, 1, 6, 0.2, 0.3], k=rng.randrange(6)))])
    return [("r" + str(k), field(), field()) for k in range(n)]


def write_file(path: str, rows: list[tuple], end: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(f"a,b,c{end}")
        for row in rows:
            f.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + end)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_over_block_ends_stay_whole(spark, small_blocks, end):
    folder = tempfile.mkdtemp(prefix="roastlab-csv-")
    rows = {name: random_rows(seed, 250) for seed, name in enumerate(["one.csv", "two.csv"])}
    for name, part in rows.items():
        write_file(os.path.join(folder, name), part, end)
    found = read_csv(spark, folder, SCHEMA)
    assert found.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([*rows["one.csv"], *rows["two.csv"]], key=repr)


def test_written_file_is_one_and_reads_back(spark, small_blocks):
    path = os.path.join(tempfile.mkdtemp(prefix="roastlab-csv-"), "table.csv")
    rows = random_rows(5, 300)
    for part in (rows[:10], rows):  # the second file replaces the first
        assert write_csv(spark.createDataFrame(part, SCHEMA).repartition(7), path, ["a", "b", "c"]) == len(part)
    assert os.path.isfile(path) and not [f for f in os.listdir(os.path.dirname(path)) if "table.csv-" in f]
    assert sorted(map(tuple, read_csv(spark, path, SCHEMA).collect()), key=repr) == sorted(rows, key=repr)
    with open(path, encoding="utf-8", newline="") as f:
        header, *records = csv.reader(f)
    assert header == ["a", "b", "c"]
    assert [r[0] for r in records] == sorted(r[0] for r in rows)


def test_an_unclosed_quote_fails_at_once(spark, small_blocks):
    path = os.path.join(tempfile.mkdtemp(prefix="roastlab-csv-"), "open.csv")
    with open(path, "w") as f:
        f.write('a,b,c\n1,2,3\n4,"5,6\n' + "7,8,9\n" * 100)
    with pytest.raises(ValueError, match="never closed"):
        read_csv(spark, path, SCHEMA)


def test_only_a_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="roastlab-csv-"), "empty.csv")
    assert write_csv(spark.createDataFrame([], SCHEMA), path) == 0
    assert read_csv(spark, path, SCHEMA).collect() == []


def test_one_file_is_written_by_many_tasks(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="roastlab-csv-"), "table.csv")
    files.write_text(spark, path, "earlier")  # with a checksum beside it
    monkeypatch.setattr(files, "only_part", None)  # what a single task wrote
    rows = spark.range(0, 1000, 1, 5).selectExpr("cast(id as string) a", "'x,y' b", "cast(null as string) c")
    assert write_csv(rows, path) == 1000
    with open(path) as f:
        assert f.read() == "a,b,c\n" + "".join(f'{k},"x,y",\n' for k in range(1000))
    assert read_csv(spark, path, SCHEMA).count() == 1000
