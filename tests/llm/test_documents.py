"""Document operators against plain versions, over small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roastlab.llm import language_id, line_dedup, packing, queries, simhash_dedup, substring_dedup

# Columns beyond the needed ones carry names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, key int, change string, starts int"


def corpus() -> list[tuple]:
    """Random texts over few words, with copies, shared passages, nulls and repeated rows (made up for the test)."""
    rng = random.Random(5)
    sentence = lambda n: " ".join(rng.choice("ab cd ef gh ij kl mn é! ß".split()) + str(rng.randrange(9)) for _ in range(n))
    shared, lines = sentence(30), [sentence(4) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", shared, f"x {shared}\n{sentence(9)}", shared + " " + shared, sentence(3000)]
    texts += ["\n".join([sentence(5), *lines[i % 3 :], sentence(3)]) for i in range(6)] + [texts[7], texts[7] + " end"]
    rows = [(k, t, "en", f"s{k % 3}", 1, "c", 2) for k, t in enumerate(texts)]
    return [*rows, rows[5], rows[1], (None, shared, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def order(doc_id: int | None) -> int:
    return -1 if doc_id is None else doc_id


def test_repeated_passages_equal_plain_search(docs, nothing):
    seen: dict[tuple, tuple] = {}
    for doc_id, text, *_ in sorted(corpus(), key=lambda r: order(r[0])):
        found = words(text)
        for start in range(len(found) - 19):
            seen.setdefault(tuple(found[start : start + 20]), (order(doc_id), start))
    expected = []
    for doc_id, text, *_ in corpus():
        found = words(text)
        gone = {w for s in range(len(found) - 19) if seen[tuple(found[s : s + 20])] != (order(doc_id), s) for w in range(s, s + 20)}
        expected.append((order(doc_id), len(found), len(gone), [w for k, w in enumerate(found) if k not in gone]))
    out = substring_dedup.remove_repeated_passages(docs, counts=True)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, words(r.text)) for r in out.collect()) == sorted(expected)
    untouched = {r.doc_id: r.text for r in out.where("n_removed = 0").collect()}
    assert all(untouched.get(k, t) == t for k, t, *_ in corpus())
    assert substring_dedup.remove_repeated_passages(nothing).columns == docs.columns
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_repeated_runs_of_lines_go(docs, nothing):
    out = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs, counts=True).collect()}
    texts = {r[0]: r[1] for r in corpus()}
    # documents 8 to 13 share lines 3 to 6 of six; the first to hold them keeps them
    assert out[8].n_removed == 0 and out[8].text == texts[8]
    for doc_id in (11,):  # the same six lines as document 8, between two lines of its own
        kept = out[doc_id].text.split("\n")
        assert kept == [texts[doc_id].split("\n")[0], texts[doc_id].split("\n")[-1]]
    assert out[0].text is None and out[1].text == "" and out[3].text == "one"
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def removed_by_plain_search(texts: list[str]) -> list[list[str]]:
    """The lines that stay of each text, by comparing every run with all earlier ones."""
    seen, out = {}, []
    for doc_id, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                long = end - start >= 3 or len(words(" ".join(run))) >= 20
                whole = len(run) == len(lines) and not long  # such short texts are compared with each other only
                if (long or whole) and seen.setdefault((whole, *run), (doc_id, start)) != (doc_id, start):
                    gone.update(range(start, end))
        out.append([line for k, line in enumerate(lines) if k not in gone])
    return out


def test_removed_lines_equal_plain_search(spark):
    rng = random.Random(1)
    texts = ["a\nb\nx", "a\nb\nc", "a\nb\nc"]  # the third repeats the second, not the first place of its first two lines
    texts += ["\n".join(str(rng.randrange(5)) for _ in range(rng.randrange(1, 12))) for _ in range(150)]
    phrase = lambda: " ".join([rng.choice("pq")] * rng.choice([1, 7, 13, 19, 20, 60]))
    texts += ["\n".join(phrase() for _ in range(rng.randrange(1, 5))) for _ in range(150)]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kept = {r.doc_id: r.text.split("\n") if r.text else [] for r in out}
    assert kept[2] == [] and [kept[k] for k in range(len(texts))] == removed_by_plain_search(texts)


def test_long_lines_and_short_copies_go_at_any_run_length(spark):
    long = " ".join(f"w{k}" for k in range(20))
    texts = ["a\n" + long, "b\n" + long + "\nc", "short", "short", "d\nshort", "e\nf", "e\nf"]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(out)] == [texts[0], "b\nc", "short", "", "d\nshort", "e\nf", ""]


def test_fingerprints_and_groups_equal_plain_versions(docs, nothing):
    def plain(text: str | None) -> int:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or [" ".join(found)] * bool(found)
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(order(r[0]), plain(r[1])) for r in corpus()]
    groups = {doc_id: doc_id for doc_id, _ in rows}
    for _ in rows:  # spread the smallest id until nothing changes
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= 2:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    out = simhash_dedup.simhash_near_duplicates(docs).collect()
    assert sorted((order(r.doc_id), int(r.fingerprint, 16)) for r in out) == sorted(rows)
    named = {a: min([b for b in groups if groups[b] == groups[a] and b >= 0]) for a in groups}  # a null id names no group
    assert {order(r.doc_id): r.component_id for r in out} == named
    assert simhash_dedup.simhash_near_duplicates(nothing).count() == 0
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *named.values()}


def test_ball_hashing_links_long_chains(spark):
    chain = [0]
    for step in range(20):
        chain.append(chain[-1] ^ (3 << (3 * step)))
    prints = spark.createDataFrame([(f,) for f in chain], "fingerprint long")
    links = {frozenset(map(int, r)) for r in simhash_dedup.linked_fingerprints(prints).collect()}
    assert links == {frozenset(x) for x in zip(chain, chain[1:], strict=False)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " ", "b"), (3, "quite another text", "c"), (3, "of the same id as one more", "c"), (None, text, "d")]
    kept = simhash_dedup.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)


def test_packing_holds_every_word_once_without_conflicts(docs, nothing):
    out = packing.pack_documents(docs, capacity=50).collect()
    sources = {r[0]: r[3] for r in corpus()}
    pieces = {}
    for row in out:
        assert row.n_words == sum(p.n_words for p in row.pieces) <= 50 and len(words(row.text)) == row.n_words
        held = [sources[p.doc_id] for p in row.pieces if p.n_words and sources[p.doc_id] is not None]
        assert len(held) == len(set(held))
        for p in row.pieces:
            pieces.setdefault(order(p.doc_id), []).append(p.n_words)
    total = {}
    for doc_id, text, *_ in corpus():
        total[order(doc_id)] = total.get(order(doc_id), 0) + len(words(text))
    assert {k: sum(v) for k, v in pieces.items()} == total
    assert packing.pack_documents(nothing).count() == 0


def test_texts_without_words_make_no_sequence(spark):
    schema = "doc_id long, text string, source string"
    empty = [(k, t, "a") for k, t in enumerate([None, "", " ", "\n", "", " "])]
    assert packing.pack_documents(spark.createDataFrame(empty, schema)).count() == 0
    (row,) = packing.pack_documents(spark.createDataFrame([*empty, (9, "some words", "a")], schema)).collect()
    assert sorted(row.doc_ids) == [0, 1, 2, 3, 4, 5, 9] and (row.n_words, row.text) == (2, "some words")


def test_best_fit_equals_a_plain_search_over_all_bins():
    rng = random.Random(8)
    lengths, conflicts = [rng.randrange(1, 60) for _ in range(300)], [1 << rng.randrange(12) | 1 << rng.randrange(12, 90) for _ in range(300)]
    found, bins = packing.best_fit(lengths, conflicts, 100), []
    for item in sorted(range(300), key=lambda i: -lengths[i]):
        fits = [b for b in bins if b[0] >= lengths[item] and not b[1] & conflicts[item]]
        place = bins[found[item]] if found[item] < len(bins) else None
        assert (place[0] == min(fits)[0] and place in fits) if fits else place is None
        if place is None:
            bins.append(place := [100, 0])
        place[0] -= lengths[item]
        place[1] |= conflicts[item]


def test_near_copies_are_packed_apart(spark, tmp_path):
    text = " ".join(f"word{k}" for k in range(40))
    texts = [text, text.replace("word7 ", "Word7 "), text + "\n", text, "other words", None, "", " "]
    rows = [(k, t, f"s{k}") for k, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(d for r in packed for d in r.doc_ids) == [0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert all(len({0, 1, 2, 3} & set(r.doc_ids)) <= 1 for r in packed) and len(packed) == 5


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([7, 6, 3, 3], [0, 0, 0, 0], 10) == [0, 1, 0, 1]
    assert packing.best_fit([7, 6, 3], [1, 0, 1], 10) == [0, 1, 1]
    assert packing.best_fit([5, 5], [1, 1], 10) == [0, 1]


def test_languages_are_learned_and_spans_found(spark, nothing):
    # made-up languages with letters of their own
    rng = random.Random(3)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    known = {"aa": "abcde", "bb": "fghij", "ru": "бвгдж"}
    rows = [(k, say(known[lang], 40), lang) for k, lang in enumerate(list(known) * 12)]
    model = language_id.fit(spark.createDataFrame([*rows, (99, None, "aa"), (98, "abc", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "ru"]
    mixed = say("abcde", 20) + ". " + say("fghij", 30)
    tried = [(1, mixed), (2, None), (3, "12 !?"), (4, say("бвгдж", 3)), (5, ""), (1, mixed)]
    found = language_id.identify_languages(spark.createDataFrame(tried, "doc_id long, text string"), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 6 and [by_id[k].lang_pred for k in range(1, 6)] == ["bb", "und", "und", "ru", "und"]
    assert by_id[1].score == pytest.approx(0.6) and [tuple(s) for s in by_id[1].spans] == [(0, "aa"), (mixed.index(".") + 2, "bb")]
    assert language_id.identify_languages(nothing, language_id.fit(nothing)).count() == 0

    odd = [(1, "\u0301 12"), (2, "\u10d2\u10d4 " * 9), (3, "\u10d2" * 10 + " " + say("abcde", 2)), (4, "a\u0301bcd " * 5)]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    by_id = {r.doc_id: r for r in language_id.identify_languages(rows, model).collect()}
    assert by_id[1].lang_pred == "und"  # an accent on nothing is no letter
    assert by_id[2].lang_pred in known and by_id[2].score == 0 and [s.lang for s in by_id[2].spans] == ["und"]
    assert (by_id[3].lang_pred, by_id[3].score, by_id[4].lang_pred) == ("aa", pytest.approx(0.5), "aa")
    assert sorted(r.doc_id for r in language_id.keep_identified(rows, model).collect()) == [3, 4]


def test_best_path_equals_a_plain_search():
    rng = np.random.default_rng(4)
    counts = np.array([0, 1, 6, 3, 0, 5])
    scores = rng.normal(size=(counts.sum(), 3)).astype(np.float32)
    found, end = language_id._best_path(scores, counts, 1.5), np.cumsum(counts)
    for begin, end in zip(end - counts, end, strict=True):
        own = scores[begin:end].astype(float)
        value = lambda path: sum(own[k, c] - 1.5 * (k > 0 and c != path[k - 1]) for k, c in enumerate(path))
        best = max(map(value, product(range(3), repeat=len(own))))
        assert value(found[begin:end].tolist()) == pytest.approx(best)


def test_held_out_documents_are_identified(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit(docs.where(~language_id.held_out()))
    tested = docs.where(language_id.held_out()).select("doc_id", "lang", "text")
    right = language_id.identify_languages(tested, model).join(tested, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
