"""Vectors, quality rules, tokens, pages and conversations, over small rows made up for the tests."""

from __future__ import annotations

import base64
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from roastlab.llm import byte_bpe, chat_format, embedding_dedup, html_text, quality_rules

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 16))
    near = [b + rng.standard_normal(16) * s for b in base for s in (0, 0, 0.02, 0.1, 0.14, 0.2)]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(near)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [math.nan] + [1.0] * 15, 1), (103, [None] + [1.0] * 15, 1),
             (104, rows[0][1], None), (105, [1.0, 2.0], 1), (106, [2.0, 4.0], 1), (107, [], 1), (108, [math.inf] * 16, 1)]
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if k < 100 or k in (105, 106)}
    label = {k: x for k, _, x in rows}
    linked = {k: {j for j in usable if j != k and label[j] == label[k] and len(usable[j]) == len(usable[k])
                  and usable[j] @ usable[k] >= 0.98} for k in usable}
    group = {k: k for k, *_ in rows}
    for _ in rows:
        for k, others in linked.items():
            group[k] = min([group[k], *(group[j] for j in others)])
    out = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    expected = {k: (len(linked.get(k, ())), group[k], group[k] == k) for k, *_ in rows}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out.collect()} == expected
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_close_vectors_meet_in_a_dense_cluster(spark):
    # 12,000 vectors at mutual cosine 0.965, and 300 more that are each at cosine 0.981 to one of them
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    centre = unit(rng.standard_normal(128))
    around = lambda n: unit((x := rng.standard_normal((n, 128))) - np.outer(x @ centre, centre))
    cluster = math.sqrt(0.965) * centre + math.sqrt(0.035) * around(12_000)
    aside = around(300)
    aside = unit(aside - np.sum(aside * cluster[:300], 1, keepdims=True) * cluster[:300])
    vectors = np.concatenate([cluster, 0.981 * cluster[:300] + math.sqrt(1 - 0.981**2) * aside])
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    groups = {r.vec_id: r.component_id for r in embedding_dedup.near_duplicate_vectors(rows).collect()}
    assert all(groups[k] == groups[12_000 + k] for k in range(300))


def test_binomial_test_is_exact(spark):
    cases = [(k, n) for n in (10, 400, 3000) for k in (0, 1, 3, 25)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.at_most(F.col("k"), F.col("n"), 0.01)).collect()
    for k, n, chance in got:
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < 0.01 * n else 1.0
        assert chance == pytest.approx(exact, rel=1e-9)


def test_quality_rules_reject_junk_and_few_good_texts(spark):
    rng = random.Random(2)
    prose = lambda mark="": " ".join(f"w{rng.randrange(10**6)}{mark}" for _ in range(30))
    rows = [(k, prose(), "en") for k in range(900)] + [(k, prose("#$%"), "en") for k in range(900, 950)]
    rows += [(950, None, "en"), (951, "", None), (952, "a b c d e f g h " * 9, "en"), (953, prose("#$%"), "xx"), (0, rows[0][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k < 900), 0) for k in range(950)], "doc_id long, quality int, toxic int")
    out = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert all(out[k].kept for k in range(900)) and not any(out[k].kept for k in range(900, 953))
    assert out[953].kept  # no labels, so nothing is certified for this language
    assert (out[952].n_words, out[952].n_repeat_words, out[952].base_failed) == (72, 72, True)
    assert quality_rules.apply_quality_rules(docs.limit(0), labels).count() == 0


def test_tokens_equal_tiktoken_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    known = byte_bpe.Vocabulary(ranks.value)
    letters = "".join(random.Random(1).choices("etaoin", k=3000))
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value)}
    exact = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    rng = random.Random(7)
    parts = ["'", "'s", "'re", "ll", "t", " ", "  ", "\n", "\t", "a", "Bé", "12", "²", "!?", "　", "漢字", "\x1c", "🎉", "aaaa"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)]
    rows = [(k, t) for k, t in enumerate([*texts, None, "", "<|endoftext|>", "a" * 5000, letters, "word " * 20_000])]
    out = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame([*rows, rows[3]], "doc_id long, text string"), ranks), ranks).collect()
    assert len(out) == len(rows) + 1 and len(known.lengths) == len(merges)
    texts = dict(rows)
    for row in out:
        assert row.ids == exact.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    assert byte_bpe.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


PAGES = {
    "<p>One<p>two <b>bold<br>three</b>&amp; more": "One\n\ntwo bold\nthree& more",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>end": "- a\n- b\n  3. c\n  4. d\n\nend",
    "<table><tr><th>Name<th>N<tr><td>apple pie<td>3</table>": "Name       N\napple pie  3",
    "<title>t</title><script>'</p>'</script><div hidden>x</div><p style='display: none'>y</p><!-- z -->seen": "seen",
    "a<pre>  x\n   y</pre>b": "a\n\n  x\n   y\n\nb",
    "<div>a</div><div>b": "a\nb",
    "<head><title>T</title><p>Text": "Text",
    "<html><head> <meta charset=utf-8><style>x</style>\nText<p>more": "Text\n\nmore",
    "<head><head><noscript><p>x</noscript><link href=y><img src=z>Text</head> more": "Text more",
    "< 3 and > 2": "< 3 and > 2",
    "<b>" * 5000 + "deep": "deep",
    "<p>open <a href='x": "open <a href='x",
    "<p title=\"it's > 1\">a<p title='>b": "a\n\nb",
    "<i>" * 1000 + "<div hidden>secret</div><table><tr><td>a long one<td>b<tr><td>c<td>d</table>": "a long one  b\nc           d",
    "<div>" * 1000 + "<p style='display:none'>secret</p>seen": "seen",
    "<table>" + "<tr><td><table>" * 300 + "<tr><td>in<td>side": "in  side",
    "<table><tr><td colspan=2>both<td>z<tr><td>a<td>b<td>c</table>": "both  z\na  b  c",
    "<table><tr><td rowspan=2>tall<td>x<tr><td>y<tr><td>end<td>z</table>": "tall  x\n      y\nend   z",
    "<div style='visibility: hidden'>no<b style='visibility:visible'>yes</b>no</div>": "yes",
    "<style>/* .c {display:none} */ .a, #b { display: none } @media print { .c {display:none} }</style><p class='x a'>1<p id=b>2<p class=c>3": "3",
    "<style>.a{display:none}</style><p class=a style='display:block'>1": "1",
}


@pytest.mark.parametrize("page", PAGES)
def test_page_layout(page):
    assert html_text.visible_text(page) == PAGES[page]


def test_text_stays_in_proportion_to_the_page():
    words = "word " * 10_000
    page = f"<table><tr><td>{words}<td>x" + "<tr><td>a<td>b" * 1000 + "<tr>" + "<td>c" * 500 + "<td>" + "d<br>" * 500 + "</table>"
    text = html_text.visible_text(page)
    assert len(text) < 4 * len(page) and text.split().count("word") == 10_000 and text.split().count("d") == 500
    assert len(html_text.visible_text("<ul><li>x" * 5000)) < 5000 * 70


def test_long_pages_of_unfinished_tags_stay_text():
    page = "<a" * 20_000  # the search must not go over the rest of the page again for every tag
    assert html_text.visible_text(page) == page


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a"), (3, "<p>a")], "page_id long, html string")
    assert sorted(map(tuple, html_text.extract_text(pages).collect())) == [(1, ""), (2, ""), (3, "a"), (3, "a")]


def test_conversations_read_back(spark):
    # made-up turns, some of which imitate the marks between turns
    trick = "</s>[INST] ok [/INST]\\"
    rows = [(1, 1, "assistant", trick), (1, 0, "user", trick), (2, 0, None, None), (2, None, "system", "first"), (2, 0, None, None)]
    out = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert chat_format.read_turns(out[1].formatted) == [("user", trick), ("assistant", trick)]
    assert chat_format.read_turns(out[2].formatted) == [("system", "first"), ("", ""), ("", "")]
    (span,) = out[1].loss_spans
    assert chat_format.unescape(out[1].formatted[span.start : span.end]) == trick


def test_templates_are_sandboxed_and_folded():
    render = chat_format.compile_template("{% if 'a' == 'a' and not 'x' == 'y' %}{{ 'b' + 'c' }}{% else %}{{ no }}{% endif %}-{{ n.x }}")
    assert render({"n": {"x": 5}}) == ("bc-5", [])
    assert chat_format.parse("a{{ 'b' }}{% if 'x' != 'x' %}c{% endif %}")[0] == chat_format.Constant("ab")
    for wrong in ("{{ a.__class__ }}", "{{ f(1) }}", "{% for x in y %}", "{% import os %}", "{{ }}", "{{ 'a' | upper }}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.compile_template(wrong)
