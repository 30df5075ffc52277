"""Language identification of mixed-language text by script, word scores and Viterbi.

A model holds, for each language, log probabilities of letter triples (hashed
to a fixed number of cells) and the scripts its letters come from. A word's
script narrows the languages that it can be in; its letter triples score them.
A Viterbi pass over the words of a text, in which every change of language
costs a penalty, then labels the text in spans.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastlab.llm.texts import by_size

UNKNOWN = "und"
CELLS = 1 << 16
# A change of language must gain this much log probability.
SWITCH_PENALTY = 12.0
# Languages with less of their letters in a script aren't considered for its words.
LEAST_SCRIPT_SHARE = 0.01
# Text labelled at a time.
BATCH_BYTES = 2 << 20

# First and last code point of each script's main blocks.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
_SCRIPTS = len(SCRIPT_RANGES) + 1  # the last one is any other script


@lru_cache(maxsize=1)
def _letter_scripts() -> np.ndarray:
    """For every code point 0 if it isn't a letter (or a mark on one), else 1 + its script."""
    table = np.full(sys.maxunicode + 1, _SCRIPTS, np.uint8)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script
    table[[unicodedata.category(chr(c))[0] not in "LM" for c in range(len(table))]] = 0
    return table


@lru_cache(maxsize=1)
def _marks() -> np.ndarray:
    """Whether each code point is a mark that stands on a letter, such as an accent."""
    return np.array([unicodedata.category(chr(c))[0] == "M" for c in range(sys.maxunicode + 1)])


def _without_bare_marks(codes: np.ndarray, scripts: np.ndarray) -> np.ndarray:
    """The scripts of letters, with 0 for runs that hold marks but no letter."""
    at, marks = np.flatnonzero(scripts), _marks()[codes]
    if marks.any():
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        bare = np.logical_and.reduceat(marks[at], first)
        scripts[at[np.repeat(bare, np.diff(np.r_[first, len(at)]))]] = 0
    return scripts


def _parts(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from by_size(batch, text_column, BATCH_BYTES)


@dataclass
class _Words:
    """The words of a batch of texts: runs of letters, one after the other."""

    cells: np.ndarray  # of each letter: the cell of the triple around it
    scripts: np.ndarray  # of each letter
    first: np.ndarray  # of each word: its first letter's place among the letters
    begin: np.ndarray  # of each word: its first letter's place in its text
    counts: np.ndarray  # of each text: its words


def _words(texts: list[str | None]) -> _Words:
    lengths = np.array([len(t or "") + 1 for t in texts])
    joined = "\n".join(t or "" for t in texts) + "\n"
    lowered = joined.lower()
    if len(lowered) != len(joined):  # a few letters become two when lowered
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in joined)
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts = _without_bare_marks(codes, _letter_scripts()[codes])
    at = np.flatnonzero(scripts)
    letters = np.where(scripts > 0, codes, np.uint32(0))
    mixed = np.uint32(0x9E3779B1) * letters
    mixed[1:] += np.uint32(0x85EBCA6B) * letters[:-1]
    mixed[:-1] += np.uint32(0xC2B2AE35) * letters[1:]
    mixed ^= mixed >> np.uint32(15)
    cells = ((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16))[at]
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1][: len(at)])
    ends = np.cumsum(lengths)
    text = np.searchsorted(ends, at[first], "right")
    return _Words(cells, scripts[at] - 1, first, at[first] - (ends - lengths)[text], np.bincount(text, minlength=len(texts)))


@dataclass
class LanguageModel:
    """Log probabilities per language of letter triples, and which scripts each language uses."""

    languages: list[str]
    triples: np.ndarray  # CELLS x languages
    scripts: np.ndarray  # scripts x languages, True where the language uses the script


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count letter triples over all labelled texts; rows with a null text or language are skipped.

    The counts that reach the driver number at most languages times ``CELLS``
    plus scripts, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in _parts(batches, "text"):
            languages = np.array(batch.column(1).to_pylist(), object)
            for language in set(languages):
                words = _words([t.as_py() for t in batch.column(0).filter(pa.array(languages == language))])
                total = totals.setdefault(language, np.zeros(CELLS + _SCRIPTS, np.int64))
                total += np.bincount(words.cells, minlength=CELLS + _SCRIPTS)
                total[CELLS:] += np.bincount(words.scripts, minlength=_SCRIPTS)
        for language, total in totals.items():
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(held)), pa.array(held, pa.int32()), pa.array(total[held])], ["lang", "cell", "n"]
            )

    rows = (
        labelled.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang"))
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(count, "lang string, cell int, n long")
        .groupBy("lang", "cell").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((CELLS + _SCRIPTS, len(languages)))
    places = {name: k for k, name in enumerate(languages)}
    counts[rows["cell"].to_numpy(), [places[x] for x in rows["lang"].to_pylist()]] = rows["n"].to_numpy()
    triples, scripts = counts[:CELLS] + 0.5, counts[CELLS:]
    return LanguageModel(
        languages, np.log(triples / triples.sum(0)).astype(np.float32), scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    )


def _word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language; languages of other scripts are ruled out."""
    scores = np.empty((len(words.first), len(model.languages)), np.float32)
    for k in range(len(model.languages)):
        scores[:, k] = np.add.reduceat(model.triples[:, k][words.cells], words.first)
    possible = model.scripts[words.scripts[words.first]]
    return np.where(possible | ~possible.any(1, keepdims=True), scores, scores - 1e4)


def _best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: a Viterbi pass that takes the t-th word of all texts in one step."""
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0))
    best = np.zeros((len(counts), scores.shape[1]), np.float64)
    came = np.empty(scores.shape, np.uint16)
    own = np.arange(scores.shape[1])
    for t, n in enumerate(active):
        here = best[:n]
        change = here.max(1, keepdims=True) - penalty
        came[starts[:n] + t] = np.where(here >= change, own, here.argmax(1)[:, None])
        best[:n] = np.maximum(here, change) + scores[starts[:n] + t]
    path, state = np.empty(len(scores), np.intp), best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        rows = starts[: active[t]] + t
        path[rows] = state[: active[t]]
        state[: active[t]] = came[rows, state[: active[t]]]
    return path


def _labelled(texts: list[str | None], model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Main language, its share of the letters, and the spans of each text."""
    words, n, known = _words(texts), len(texts), len(model.languages)
    letters = np.zeros((n, known + 1))  # by language, and in scripts that no language uses
    closest = np.zeros((n, known))  # by the least unlikely language, whatever the script
    text = np.repeat(np.arange(n), words.counts)
    path = np.full(len(text), known)
    if known and len(text):
        path = _best_path(_word_scores(words, model), words.counts, penalty)
        sizes = np.diff(np.r_[words.first, len(words.cells)])
        np.add.at(closest, (text, path), sizes)
        path[~model.scripts[words.scripts[words.first]].any(1)] = known
        np.add.at(letters, (text, path), sizes)
    total, own = letters.sum(1), letters[:, :known]
    main = np.where(own.any(1), own.argmax(1), closest.argmax(1)) if known else np.zeros(n, np.intp)
    names = np.array([*model.languages, UNKNOWN], object)
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    spans = pa.StructArray.from_arrays(
        [pa.array(words.begin[new], pa.int32()), pa.array(names[path[new]], pa.string())], ["start", "lang"]
    )
    offsets = pa.array(np.searchsorted(text[new], np.arange(n + 1)), pa.int32())
    score = own.max(1, initial=0) / np.maximum(total, 1)
    return names[np.where(closest.any(1), main, known)], score, pa.ListArray.from_arrays(offsets, spans)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Label each text's spans with their language.

    Returns one row per input row: the id column, ``lang_pred`` (the language
    of most letters; ``und`` for a text that is null or has no letters, or if
    the model knows no language), ``score`` (that language's share of the
    letters, 0 to 1; words in a script that no known language uses lower it and
    are ``und`` among the spans) and ``spans``, an array of (start, lang) with the place in
    characters where each span begins. Repeated rows stay repeated.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, "text"):
            languages, scores, spans = _labelled(batch.column(1).to_pylist(), model, penalty)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores), spans], ["id", "lang_pred", "score", "spans"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(label, f"id {kind}, lang_pred string, score double, spans array<struct<start int, lang string>>")
        .withColumnRenamed("id", id_column)
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text_column: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """The rows whose text has a main language: one that holds at least ``least_score`` of its letters.

    Null texts and texts without letters go. The columns stay as they are.
    """
    place = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, text_column):
            languages, scores, _ = _labelled(batch.column(place).to_pylist(), model, penalty)
            yield batch.filter(pa.array((languages != UNKNOWN) & (scores >= least_score)))

    return docs.mapInArrow(kept, docs.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model is fitted on, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
