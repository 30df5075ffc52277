"""The tree of shared prefixes against a plain version that holds all prefixes in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from roastlab.llm import prefix_tree
from roastlab.llm.scratch import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"


def conversations() -> list[tuple]:
    """Made-up chats over few short texts, so that many begin alike; with nulls, ties and repeated rows."""
    rng = random.Random(11)
    rows = []
    for conv_id in range(120):
        for turn in range(rng.randrange(1, 6)):
            text = rng.choice(["go on", "yes", "", None]) if turn else rng.choice(["hi", "hi there you"])
            rows.append((conv_id, turn, ["user", "assistant"][turn % 2], text, 1, "x"))
    rows += [(500, None, "user", "hi", 1, "x"), (500, None, None, "hi", 1, "x"), (501, 3, "user", "hi", 1, "x"), rows[0], rows[0]]
    rows += [(600, turn, "user", f"turn {turn}", 1, "x") for turn in range(300)] + [(None, 0, "user", "hi", 1, "x")]
    return rows


def plainly(rows: list[tuple], extra_ids: list[int]) -> list[tuple]:
    chats = defaultdict(list, {c: [] for c in extra_ids})
    for conv_id, turn, role, text, *_ in rows:
        chats[-(1 << 63) if conv_id is None else conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, chat in sorted(chats.items()):
        path = tuple(t[2:] for t in sorted(chat))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv_id)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
        ids = ",".join(map(str, ends[path]))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ids.encode()).hexdigest()
        out.append((members[path][0], len(path), parent, len(members[path]), len(children[path]), leaves[path], saved[path], digest))
    return out


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("block", [8192, 3])
def test_equals_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(700,), (701,)], "conv_id long")
    out = prefix_tree.prefix_tree(turns, ids)
    assert in_order(out.collect()) == in_order(plainly(rows, [700, 701]))


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ranks_of_a_shuffled_list(spark):
    items = random.Random(2).sample(range(10**6), 1000)
    links = spark.createDataFrame(list(zip(items, [*items[1:], None], strict=True)), "item long, next long")
    ranks = {r.item: r.to_end for r in prefix_tree.rank_list(links.repartition(5), Scratch(spark, "ranks")).collect()}
    assert [ranks[i] for i in items] == list(range(999, -1, -1))
