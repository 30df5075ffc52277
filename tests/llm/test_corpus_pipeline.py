"""The stages from documents to packed sequences, over small rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents() -> list[tuple]:
    """Prose of its own in each document, then copies, shared lines and passages, and texts without words."""
    rng = random.Random(11)
    say = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    own = [say(60) for _ in range(20)]
    lines, passage = "\n".join(say(5) for _ in range(4)), say(40)
    texts = own + [own[3], own[4] + "  ", f"{lines}\n{say(50)}", f"{say(50)}\n{lines}", f"{say(30)} {passage}", f"{passage} {say(30)}"]
    texts += [None, "", "12 34 !?", say(5000)]
    return [(k, t, "aa", None if k == 7 else f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_what_is_new_and_the_columns(spark, stored):
    docs, kept = spark.read.parquet(f"{stored}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, stored)
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    texts = {r[0]: r[1] for r in documents()}
    assert set(texts) - set(kept["language identification"]) == {26, 27, 28}  # no letters
    assert kept["line dedup"][22] == texts[22] and kept["line dedup"][23] == texts[23].split("\n")[0]
    assert set(kept["line dedup"]) - set(kept["SimHash near-dedup"]) == {20, 21}  # copies of 3 and 4
    last = kept["substring dedup"]
    assert last[24] == texts[24] and last[25].split() == texts[25].split()[40:]
    assert all(last[k] == texts[k] for k in [*range(20), 29])


def test_every_kept_word_is_packed(spark, stored):
    packed = corpus_pipeline.run(spark, stored).collect()
    assert {d for r in packed for d in r.doc_ids} == {*range(20), 22, 23, 24, 25, 29}
    assert sum(r.n_words for r in packed) == 20 * 60 + 70 + 50 + 70 + 30 + 5000


def test_stages_take_empty_tables_and_null_columns(spark, stored):
    nothing = spark.createDataFrame([], SCHEMA)
    unknown = spark.createDataFrame([(1, None, None, None, None), (2, "ab cd", None, None, None)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, stored).count() == 0
        stage(spark, unknown, stored).collect()
