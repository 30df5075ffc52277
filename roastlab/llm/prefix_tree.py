"""The tree of prefixes that conversations share, with what caching them saves.

Conversations that begin with the same turns share the nodes of a tree: one
node for each distinct sequence of first turns, below a root without text.
Figures of whole subtrees come from an Euler tour. Each node has an arc that
enters it and one that leaves it, and each arc points to the one that follows
when the tree is walked around. The arcs are ranked by pointer jumping: in
every round each arc learns where its successor's pointer leads, so pointers
double their reach and all rounds together take the logarithm of the tour's
length. In tour order, what lies between a node's two arcs is its subtree, so
a difference of two prefix sums gives any total over it.

No conversation, node or set of siblings is gathered in one task: running
totals are taken in blocks, and siblings are linked in a sorted table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastlab.llm.scratch import Scratch
from roastlab.llm.texts import document_key

# Turns, ids or arcs that one block holds.
BLOCK = 8192

_WORD = r"[^\x20\x09-\x0D]+"
# Four sums of 32 bits of each turn's digest identify a sequence of turns.
_DIGEST = ["d0", "d1", "d2", "d3"]
_NODE = ["depth", *_DIGEST]


def _running_totals(rows: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add to rows with a column ``block`` the totals of ``values`` up to each row, per key and in order."""
    inside = Window.partitionBy(*keys, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "block").agg(*(F.sum(v).alias(f"all_{n}") for n, v in values.items()))
    offsets = blocks.select(
        *keys, "block", *(F.coalesce(F.sum(f"all_{n}").over(before), F.lit(0)).alias(f"before_{n}") for n in values)
    )
    summed = rows.withColumns({n: F.sum(v).over(inside) for n, v in values.items()}).join(offsets, [*keys, "block"])
    return summed.withColumns({n: F.col(n) + F.col(f"before_{n}") for n in values}).drop("block", *(f"before_{n}" for n in values))


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the turns of each conversation, numbered from 1.

    Turns are ordered by ``turn``, null first, then by role and text. Null
    roles and texts become empty; a null ``conv_id`` counts as the smallest.
    """
    rows = turns.select(
        document_key("conv_id").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    blocks = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 63))))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return _running_totals(blocks, ["conv_id"], order, {"position": F.lit(1)}).select("conv_id", "position", "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each sequence of first turns of each conversation, from the empty one on: its digest, and that without its last turn."""
    digest = F.md5(F.concat_ws(":", "position", F.length("role"), "role", "text"))
    part = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"own_{d}") for k, d in enumerate(_DIGEST)]
    rows = number_turns(turns).select(
        "conv_id", F.col("position").alias("depth"), F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"), *part
    )
    rows = _running_totals(
        rows.withColumn("block", F.floor(F.col("depth") / BLOCK)), ["conv_id"], [F.col("depth")], {d: F.col(f"own_{d}") for d in _DIGEST}
    )
    above = [(F.col(d) - F.col(f"own_{d}")).alias(f"above_{d}") for d in _DIGEST]
    roots = conversations.select(document_key("conv_id").alias("conv_id")).distinct().select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in (*_NODE, "words")), *(F.lit(None).cast("long").alias(f"above_{d}") for d in _DIGEST)
    )
    return rows.select("conv_id", *_NODE, "words", *above).unionByName(roots)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows ``(node, block, ids)`` in order; holds one row at a time."""
    node, digest = None, None
    for batch in batches:
        out = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    out.append((*node.values(), digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(out)
    if node is not None:
        yield _digests([(*node.values(), digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 6
    kinds = [pa.int64()] * 5 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*_NODE, "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node at which conversations end: the digest of their ids, in order and joined by commas."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("node"))
    blocks = last.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block")
    return ordered.mapInArrow(_digest_ids, ", ".join(f"{c} long" for c in _NODE) + ", ends_sha256 string")


def _numbered(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Number the nodes so that siblings stand side by side, and add each one's next sibling."""
    above = [f"above_{d}" for d in _DIGEST]
    order = ["depth", *above, "conv_id"]
    parts = scratch.keep(nodes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    here = Window.partitionBy("part").orderBy(*order)
    rows = parts.withColumn("node", F.shiftleft(F.col("part").cast("long"), 36) + F.row_number().over(here))
    family = F.struct("depth", *above)
    rows = rows.withColumn("following", F.lead(F.struct(family.alias("family"), "node")).over(here))
    # the last row of a part is followed by the first of the next part
    firsts = parts.groupBy("part").agg(F.min(family).alias("family"))
    first = F.struct("family", (F.shiftleft(F.col("part").cast("long"), 36) + 1).alias("node"))
    firsts = firsts.select("part", F.lead(first).over(Window.orderBy("part")).alias("next_part"))
    following = F.coalesce("following", "next_part")
    return rows.join(firsts, "part").withColumn(
        "sibling", F.when(following["family"] == family, following["node"])
    ).drop("part", "following", "next_part")


def rank_list(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(item, to_end)``: how many links lead from each item of a linked list to its last one.

    ``links`` has the long columns ``item`` and ``next``, which is null for the last item.
    """
    reach = scratch.keep(links.select("item", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("to_end")))
    while not reach.where("next IS NOT NULL").isEmpty():
        ahead = reach.select(F.col("item").alias("next"), F.col("next").alias("then"), F.col("to_end").alias("more"))
        moving = reach.where("next IS NOT NULL").join(ahead, "next").select("item", F.col("then").alias("next"), F.expr("to_end + more").alias("to_end"))
        earlier, reach = reach, scratch.keep(moving.union(reach.where("next IS NULL")))
        scratch.drop(earlier)
    return reach.select("item", "to_end")


def _subtree_totals(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, n_leaves, saved_tokens)`` over each node's subtree, from prefix sums along the Euler tour."""
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = F.array(
        F.struct(enter.alias("item"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
        F.when(F.col("last_child").isNotNull(), F.struct((F.col("last_child") * 2 + 1).alias("item"), leave.alias("next"))),
        F.when(F.col("sibling").isNotNull(), F.struct(leave.alias("item"), (F.col("sibling") * 2).alias("next"))),
        F.when(F.col("depth") == 0, F.struct(leave.alias("item"), F.lit(None).cast("long").alias("next"))),
    )
    ranks = rank_list(nodes.select(F.explode(F.filter(arcs, lambda arc: arc.isNotNull())).alias("arc")).select("arc.*"), scratch)
    own = nodes.select(enter.alias("item"), F.col("first_child").isNull().cast("long").alias("leaf"), "saved")
    tour = ranks.join(own, "item", "left").na.fill(0, ["leaf", "saved"]).withColumn("block", F.floor(-F.col("to_end") / BLOCK))
    sums = _running_totals(tour, [], [F.col("to_end").desc()], {"leaves": F.col("leaf"), "tokens": F.col("saved")})
    entering = F.col("item") % 2 == 0

    def between(total: str, value: str) -> Column:
        return F.sum(F.when(entering, F.col(value) - F.col(total)).otherwise(F.col(total)))

    return sums.groupBy(F.shiftright("item", 1).alias("node")).agg(
        between("leaves", "leaf").alias("n_leaves"), between("tokens", "saved").alias("saved_tokens")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has the columns conv_id, turn, role and text; see
    ``number_turns`` for nulls and ties. Repeated rows are turns of their own.
    ``conversations`` lists the ids in a column ``conv_id`` where some have no
    turns. Without any conversation there is no node.

    Columns: ``conv_id`` (smallest id of a conversation that begins so) and
    ``depth`` (turns), which together name a node; ``parent_conv_id``;
    ``n_convs`` that begin so; ``n_children``; ``n_leaves`` of the subtree;
    ``saved_tokens``: words that need not be read again if each node of the
    subtree is read once for all its conversations; ``ends_sha256``: digest of
    the ids of the conversations that end here.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    above = [f"above_{d}" for d in _DIGEST]
    prefixes = scratch.keep(_prefixes(turns, conversations if conversations is not None else turns))
    nodes = prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), *(F.max(a).alias(a) for a in above)
    )
    numbered = scratch.keep(_numbered(nodes, scratch))
    families = numbered.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *(F.col(a).alias(d) for a, d in zip(above, _DIGEST, strict=True)))
    children = families.agg(F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count("*").alias("n_children"))
    nodes = scratch.keep(
        numbered.join(children, _NODE, "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    )
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), *(F.col(d).alias(a) for a, d in zip(above, _DIGEST, strict=True)), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.join(_subtree_totals(nodes, scratch), "node")
        .join(_ends(prefixes), _NODE, "left")
        .join(parents, ["depth", *above], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
