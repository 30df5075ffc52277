"""Near-duplicate vectors by cosine, found by sorted projection passes.

In each pass the vectors are ordered by a chain of random hashes, the signs of
random projections, so that close vectors tend to share a long beginning. Each
vector is compared with the next ``NEIGHBOURS`` in that order. In a dense
cluster too many others lie between two close vectors, so each pass also
measures how crowded every vector's place is, and the vectors that the passes
don't serve well enough are compared with each other one by one. The pairs that
prove close enough link the vectors into components; links are then counted
exactly inside each component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.llm.components import connected_components
from roastlab.llm.scratch import Scratch

LEAST_COSINE = 0.98
NEIGHBOURS = 128
# Chance that a pair just close enough never meets in any pass.
MISS_RATE = 1e-5
_HASHES = 64
# Most vectors of a block that is compared with others as a whole.
_BLOCK = 2000


def passes_for(rows: int, least_cosine: float = LEAST_COSINE) -> int:
    """Passes after which a pair at the least cosine has met, up to ``MISS_RATE``, if vectors spread evenly over the hashes.

    Vectors that share enough hashes to leave ``NEIGHBOURS`` others between
    them meet; each hash parts the pair with the chance angle / pi. Half the
    pairs may also be parted by the border between two tasks.
    """
    shared = max(0.0, math.log2(max(rows, 1) / NEIGHBOURS) + 1)
    meet = 0.5 * (1 - math.acos(least_cosine) / math.pi) ** shared
    return math.ceil(math.log(MISS_RATE) / math.log(1 - meet))


@lru_cache(maxsize=8)
def _projections(size: int, passes: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, passes * _HASHES), np.float32)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of unit length, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # keeps the squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _order_keys(passes: int):
    """One row per vector and pass, with the hashes of the pass as bytes that sort like the bits."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                signs = _matrix(part.column("vector")).astype(np.float32) @ _projections(int(size), passes) > 0
                packed = np.packbits(signs, axis=1).reshape(-1, passes, _HASHES // 8)
                for k in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k] * len(part), pa.int32()), *part.columns, pa.array([x.tobytes() for x in packed[:, k]])],
                        ["pass", *part.schema.names, "hashes"],
                    )

    return keys


def _joined(unit: np.ndarray, least_cosine: float) -> np.ndarray:
    """For each vector the first one that it reaches over close pairs."""
    close = unit @ unit.T >= least_cosine
    np.fill_diagonal(close, True)
    root = np.arange(len(unit))
    while (lower := np.where(close, root, len(unit)).min(1)).tolist() != root.tolist():
        root = lower
    return root


def _miss_chances(lists: np.ndarray, hashes: np.ndarray, least_cosine: float) -> np.ndarray:
    """Log chance that a row isn't compared with a vector at the least cosine, for all but the outer ``NEIGHBOURS`` rows.

    Whatever shares more hashes with a row than the rows ``NEIGHBOURS`` places
    before and after it lies between these two, and is compared with it.
    """
    n = NEIGHBOURS
    differ = np.unpackbits(hashes[n:] ^ hashes[:-n], axis=1)
    shared = np.where(differ.any(1), differ.argmax(1), _HASHES) + 1
    shared[(lists[n:] != lists[:-n]).any(1)] = 0
    needed = np.maximum(shared[:-n], shared[n:])
    meet = np.where(needed > _HASHES, 0.0, (1 - math.acos(min(least_cosine, 1.0)) / math.pi) ** needed)
    return np.log(np.maximum(1 - meet, 1e-20))


def _close_neighbours(least_cosine: float):
    """Links that join what is close within each window of the sorted rows, not every pair.

    Rows without ``b`` hold the log chance that ``a`` misses a close vector in this pass.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
            lists = np.stack([rows[c].to_numpy() for c in ("pass", "label", "size")], 1)
            borders = np.flatnonzero(np.r_[True, (np.diff(lists, axis=0) != 0).any(1), True])
            found = []
            for start, end in zip(borders, borders[1:], strict=False):
                ids = rows["id"].slice(start, end - start).to_numpy()
                unit = _matrix(rows["vector"].slice(start, end - start).combine_chunks())
                for at in range(0, max(len(ids) - 1, 1), NEIGHBOURS):
                    root = _joined(unit[at : at + 2 * NEIGHBOURS], least_cosine)
                    found.append(np.stack([ids[at : at + 2 * NEIGHBOURS], ids[at + root]], 1))
            pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.nulls(len(pairs), pa.float64())], ["a", "b", "missed"]
            )
            if rows.num_rows > 2 * NEIGHBOURS:
                hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint8).reshape(len(lists), -1)
                missed = _miss_chances(lists, hashes, least_cosine)
                ids = rows["id"].to_numpy()[NEIGHBOURS:-NEIGHBOURS]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(missed)], ["a", "b", "missed"])
            held = rows.slice(max(rows.num_rows - 2 * NEIGHBOURS, 0))

    return links


def _links_among(crowded: DataFrame, least_cosine: float, scratch: Scratch) -> DataFrame:
    """Links that join all close vectors of ``crowded`` with equal label and size; every two blocks meet in one task."""

    def links(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        return pa.table({"a": ids, "b": ids[_joined(_matrix(group["vector"].combine_chunks()), least_cosine)]})

    blocks = F.ceil(F.greatest(F.sqrt(F.count("*")) / 4, F.count("*") / _BLOCK)).cast("int")
    sizes = scratch.keep(crowded.groupBy("label", "size").agg(blocks.alias("blocks")))
    return (
        crowded.join(sizes, ["label", "size"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "vector")
        .groupBy("label", "size", "low", "high").applyInArrow(links, "a long, b long").where("a <> b")
    )


def _count_links(least_cosine: float):
    """How many vectors of the other block each vector is linked to, copies counted."""

    def count(group: pa.Table) -> pa.Table:
        unit, block = _matrix(group["vector"].combine_chunks()), group["block"].to_numpy()
        copies, low, high = group["copies"].to_numpy(), group["low"][0].as_py(), group["high"][0].as_py()
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        close = unit[one] @ unit[other].T >= least_cosine
        linked = np.zeros(len(block), np.int64)
        if low == high:
            np.fill_diagonal(close, False)
        else:
            linked[other] = copies[one] @ close
        linked[one] = close @ copies[other]
        return pa.table({"id": group["id"], "linked": linked})

    return count


def _links_per_vector(classes: DataFrame, groups: DataFrame, least_cosine: float, scratch: Scratch) -> DataFrame:
    """Exact links of each vector, all of which lie in its component.

    A component of ``m`` vectors is dealt into about ``sqrt(m) / 4`` blocks
    and every two blocks meet in one task, so none holds the whole component.
    """
    sizes = scratch.keep(groups.groupBy("component").agg(F.ceil(F.sqrt(F.count("*")) / 4).cast("int").alias("blocks")))
    members = (
        groups.join(sizes, "component").join(classes.withColumnRenamed("id", "node"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", F.col("node").alias("id"), "copies", "vector")
    )
    return (
        members.groupBy("component", "low", "high").applyInArrow(_count_links(least_cosine), "id long, linked long")
        .groupBy("id").agg(F.sum("linked").alias("linked"))
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least_cosine: float = LEAST_COSINE,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns one row per input row: the id column, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is the row's own id). Vectors with a null label,
    null, empty or zero vectors, those with a null or non-finite component, and
    vectors of different length link with nothing. Equal vectors are compared
    once, as one vector with copies. Ids must be unique integers.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    kind = vectors.schema[vector_column].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    whole = vectors.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label_hash"),
                           F.col(label_column).alias("label"), F.col(vector_column).cast(kind).alias("vector"))
    usable = scratch.keep(whole.where(
        "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    ))
    classes = scratch.keep(
        usable.groupBy("label", "label_hash", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector"))
    )
    rows = classes.count()
    keys = scratch.keep(
        classes.select("id", F.col("label_hash").alias("label"), "size", "vector").mapInArrow(
            _order_keys(passes_for(rows, least_cosine)),
            f"pass int, id long, label long, size int, vector {kind}, hashes binary",
        )
    )
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["pass", "label", "size", "hashes", "id"]
    found = scratch.keep(keys.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(
        _close_neighbours(least_cosine), "a long, b long, missed double"
    ))
    scratch.drop(keys)
    served = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("missed").alias("missed")).where(
        F.col("missed") <= math.log(MISS_RATE)
    )
    crowded = scratch.keep(
        classes.select("id", F.col("label_hash").alias("label"), "size", "vector").join(served, "id", "left_anti")
    )
    links = found.where("b IS NOT NULL").select("a", "b").union(_links_among(crowded, least_cosine, scratch))
    groups = scratch.keep(connected_components(links, scratch))
    linked = scratch.keep(_links_per_vector(classes, groups, least_cosine, scratch))

    copied = classes.where("copies > 1").select("label", "vector", F.col("id").alias("first"), "copies")
    places = scratch.keep(
        usable.join(copied, ["label", "vector"]).select("id", "first", "copies")
    )
    return (
        whole.select("id").join(places, "id", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .join(linked.withColumnRenamed("id", "first"), "first", "left")
        .select(
            F.col("id").alias(id_column),
            (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
            F.coalesce(F.coalesce("component", "first") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
