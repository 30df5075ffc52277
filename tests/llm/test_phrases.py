"""Mined phrases against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roastlab.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase int, n int"


def corpus() -> list[tuple]:
    """Random texts over few words, with set phrases, odd white space and letters, nulls and repeated rows (made up for the test)."""
    rng = random.Random(7)
    words = "The the of é É a\xa0b x-y 1 Über run RUN | \x00".split(" ")
    rows = []
    for doc_id in range(400):
        bits = [rng.choice([*words, "New York City", "at  the\tend of", "go, go", "one. Two\n", "by and large", "и так"]) for _ in range(rng.randrange(60))]
        rows.append((doc_id, " ".join(bits), rng.choice(["en", "en", "de", None]), 1, 2))
    return [*rows, rows[3], (1000, None, "en", 1, 2), (1001, "", "xx", 1, 2), (1002, "same same " * 30_000, "en", 1, 2)]


def plainly(rows: list[tuple], top: int) -> list[tuple]:
    out = []
    for lang in {r[2] or "und" for r in rows}:
        count = Counter()
        for _, text, of, *_ in rows:
            if (of or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                    found = re.findall(r"[^\x20\x09]+", piece)
                    count.update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        held = set()
        for longer, b in candidates.items():
            parts = {longer[i:j] for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)} - {longer}
            held |= {p for p in parts if 100 * b >= 80 * count[p]}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if p not in held:
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        total = sum(a for p, a in count.items() if len(p) == 1)
        best = enumerate(sorted(scored)[:top], 1)
        out += [(lang, rank, p.decode(), -a, left, right, total, -score) for rank, (score, a, p, left, right) in best]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_equals_plain_count(spark, top):
    docs = spark.createDataFrame(corpus(), SCHEMA).repartition(4)
    assert sorted(tuple(r) for r in phrases.collocations(docs, top).collect()) == plainly(corpus(), top)


def test_batches_add_up(monkeypatch):
    rows = pa.RecordBatch.from_pylist([{"lang": lang or "und", "text": text} for _, text, lang, *_ in corpus()])

    def counted() -> Counter:
        total = Counter()
        for batch in phrases._count_words_and_pairs(iter([rows[:50], rows[50:]])):
            for row in batch.to_pylist():
                total[row["lang"], row["word"], row["pair"]] += row["n"]
        return total

    at_once = counted()
    monkeypatch.setattr(phrases, "BATCH_BYTES", 3000)
    assert counted() == at_once


def test_pairs_that_share_a_bit_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_bitmap", lambda pairs: b"\xff" * (1 << phrases.PAIR_BITS - 3))
    docs = spark.createDataFrame(corpus(), SCHEMA)
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == plainly(corpus(), 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_places_are_sorted_by_all_columns(monkeypatch):
    monkeypatch.setattr(phrases, "SMALL_PART", 3)
    columns = [np.random.default_rng(k).integers(0, 4, 2000) for k in range(4)]
    order = phrases.sort_places(columns, np.arange(2000))
    assert sorted(order) == list(range(2000))
    rows = list(zip(*(c[order].tolist() for c in columns), strict=True))
    assert rows == sorted(rows)


def test_words_are_numbered_without_a_call_for_each():
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    batch = phrases._Words(["en", "en", "de", "en"], [b"The cat,the\tCAT", b"..", b"  a ", b"the end " * 100_000])
    sys.setprofile(None)
    assert len(calls) < 2000
    of = [(batch.langs[batch.lang[p]], bytes(batch.texts.to_pylist()[batch.words[p]])) for p in batch.places[:7]]
    assert of == [("en", b"the"), ("en", b"cat"), ("en", b"the"), ("en", b"cat"), ("de", b"a"), ("en", b"the"), ("en", b"end")]
