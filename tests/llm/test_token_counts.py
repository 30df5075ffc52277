"""Compiled token counts against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from roastlab.llm.token_counts import TokenCounter, count_tokens

# Made-up bits of text that are hard to split: contractions, special names, odd letters, long runs.
BITS = (
    "'s 're ' '' 'LL l ll the The ing 1 23 é é ß Σ ΟΔΟΣ İ 中文 𝒳 🙂🙂 ́ -- = \x00 abab"
    " <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endof"
).split(" ") + [" ", "\n", "\t", " ", "　", "-" * 70, "q" * 300]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def by_library(tokenizer_json: str, texts: list[str]) -> list[int]:
    return [len(e.ids) for e in Tokenizer.from_str(tokenizer_json).encode_batch(texts, add_special_tokens=False)]


def test_random_texts(tokenizer_json):
    rng = random.Random(3)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(30))) for _ in range(5000)]
    texts += ["".join(rng.choices("abehrst", k=rng.randrange(1, 60))) for _ in range(5000)]
    assert TokenCounter(tokenizer_json).count_tokens(texts).tolist() == by_library(tokenizer_json, texts)


def test_forgotten_states_and_pieces_change_nothing(tokenizer_json, monkeypatch):
    monkeypatch.setattr("roastlab.llm.token_counts.REMEMBERED_STATES", 50)
    monkeypatch.setattr("roastlab.llm.token_counts.REMEMBERED_PIECES", 20)
    counter, texts = TokenCounter(tokenizer_json), [f"remembering {k} forgotten states" for k in range(40)]
    assert [counter.count_tokens([t])[0] for t in texts] == by_library(tokenizer_json, texts)


def test_tables(spark, tokenizer_json):
    texts = [None, "", " \n ", "one", "one", "word " * 60_000, "x" * 100_000]
    docs = spark.createDataFrame([(None if k == 3 else k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, text_to_count int")
    out = count_tokens(docs.repartition(3), tokenizer_json)
    assert out.columns == [*docs.columns, "n_tokens"]
    assert [r.n_tokens for r in out.orderBy("text_to_count").collect()] == by_library(tokenizer_json, [t or "" for t in texts])
    assert [r.n_tokens for r in count_tokens(out, tokenizer_json).orderBy("text_to_count").collect()][3] == 1
    assert count_tokens(docs.limit(0), tokenizer_json).collect() == []


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises((ValueError, KeyError)):
        TokenCounter('{"model": {"type": "WordPiece"}, "pre_tokenizer": {}, "added_tokens": []}')
