"""Phrases whose words stand together more often than their frequency explains.

Counts contiguous phrases of up to four words per language, exactly, and keeps
little of what can't become a result:

* The first pass over the texts counts single words, and pairs by a hash. The
  pairs are thus routed to one place by their two leading words, where the
  frequent ones are known for the whole corpus.
* The second pass sorts the places at which words begin (suffix pointers) by
  the words that follow, one word at a time: a three-way quicksort parts the
  places into those before, equal to and after a pivot word, and only the equal
  ones are compared by their next word. The sizes of equal parts are counts.
  Parts that begin with an infrequent pair are abandoned before they are sorted
  further. The counts of all batches are then summed by phrase.

Frequent pairs reach the second pass as one bitmap of fixed size. Pairs that
share a bit with a frequent one pass as well; exact counts rule them out later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roastlab.llm.scratch import Scratch
from roastlab.llm.texts import by_size

LEAST_COUNT = 30
LONGEST = 4
# Text whose phrases a task counts before it passes them on.
BATCH_BYTES = 4 << 20
# Bits of the bitmap of frequent pairs: 16 MB, whatever the corpus.
PAIR_BITS = 27
# Shares in which the phrases of a language are ranked first.
SHARES = 64
# Parts of fewer places are ordered by all their words at once.
SMALL_PART = 1 << 15

# Letters A to Z in lower case; marks and line breaks that end a piece become
# one mark, which no word can hold.
_BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes(ord(".") if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of one batch as numbers: 0 parts pieces, others count from 1."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        # one row of bytes, with a mark before and after every text
        whole = np.frombuffer(b".".join([b"", *texts, b""]).translate(_PLAIN), np.uint8)
        mark, inside = whole == ord("."), (whole != ord(" ")) & (whole != ord("\t"))
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | mark[:-1] | mark[1:]
        begins = np.flatnonzero(begins)
        offsets = np.r_[np.cumsum(inside, dtype=np.int32)[begins] - 1, np.count_nonzero(inside)].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(whole[inside])]
        numbered = pa.Array.from_buffers(pa.binary(), len(begins), buffers).dictionary_encode()  # in order of appearance: the mark is 0
        ends = np.cumsum([1, *(len(text) + 1 for text in texts)])
        sizes = np.diff(np.searchsorted(begins, ends))
        self.langs = sorted(set(langs))
        self.texts = numbered.dictionary
        self.words = np.r_[numbered.indices.to_numpy()[1:], np.zeros(LONGEST, np.int32)]
        self.lang = np.repeat(np.searchsorted(self.langs, langs).astype(np.int32), sizes)
        self.places = np.flatnonzero(self.words).astype(np.int32)

    def pair_hashes(self) -> np.ndarray:
        """For each place: a hash of its language, its word and the next one."""
        words = np.fromiter(map(xxh64_intdigest, self.texts.to_numpy(zero_copy_only=False)), np.uint64, len(self.texts))
        langs = np.array([xxh64_intdigest(lang) for lang in self.langs], np.uint64)
        both = words[self.words[self.places]]
        both *= _MIX
        both += langs[self.lang[self.places]]
        both *= _MIX
        both += words[self.words[self.places + 1]]
        both ^= both >> np.uint64(29)
        both *= _MIX
        return both


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """Read (lang, text) in batches of bounded size, joined where they are small."""
    held, size = [], 0
    for whole in batches:
        for batch in by_size(whole, "text", BATCH_BYTES):
            if held and size + batch.nbytes > BATCH_BYTES:
                words, held, size = _read(held), [], 0
                yield words
            held.append(batch)
            size += batch.nbytes
    if held:
        yield _read(held)


def _read(batches: list[pa.RecordBatch]) -> _Words:
    table = pa.Table.from_batches(batches)
    return _Words(table["lang"].to_pylist(), [t or b"" for t in table["text"].cast(pa.large_binary()).to_pylist()])


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(lang, word, pair, n)``: the count of a word, of a pair by its hash, or of all words of a language."""
    for batch in _batches(batches):
        words, lang = batch.words[batch.places].astype(np.int64), batch.lang[batch.places]
        found, counts = np.unique(words * len(batch.langs) + lang, return_counts=True)
        of_lang = pa.array(batch.langs, pa.string()).take(pa.array(found % max(len(batch.langs), 1)))
        texts = batch.texts.take(pa.array(found // max(len(batch.langs), 1)))
        yield _counted(of_lang, texts.cast(pa.string()), None, counts)
        hashes = batch.pair_hashes()[batch.words[batch.places + 1] > 0]
        found, counts = np.unique(hashes, return_counts=True)
        yield _counted(None, None, pa.array(found.view(np.int64)), counts)
        yield _counted(pa.array(batch.langs, pa.string()), None, None, np.bincount(lang, minlength=len(batch.langs)))


def _counted(lang: pa.Array | None, word: pa.Array | None, pair: pa.Array | None, counts: np.ndarray) -> pa.RecordBatch:
    nothing = [pa.nulls(len(counts), kind) for kind in (pa.string(), pa.string(), pa.int64())]
    columns = [given if given is not None else none for given, none in zip((lang, word, pair), nothing, strict=True)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], ["lang", "word", "pair", "n"])


def sort_places(columns: list[np.ndarray], places: np.ndarray) -> np.ndarray:
    """Order places by what the columns hold there, the first column first.

    A three-way quicksort over several keys: a part that is equal in one column
    is sorted on by the next, the others stay with the same one.
    """
    done, waiting = [places[:0]], [(places, 0)]
    while waiting:
        part, depth = waiting.pop()
        if depth == len(columns) or len(part) < 2:
            done.append(part)
        elif len(part) < SMALL_PART:
            done.append(part[np.lexsort([c[part] for c in reversed(columns[depth:])])])
        else:
            keys = columns[depth][part]
            pivot = keys[len(keys) // 2]
            waiting += [(part[keys > pivot], depth), (part[keys == pivot], depth + 1), (part[keys < pivot], depth)]
    return np.concatenate(done)


def _count_phrases(frequent_pairs):
    """Rows ``(lang, phrase, size, n)`` of phrases in which any two neighbours may be a frequent pair."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent_pairs.value, np.uint8)
        for batch in _batches(batches):
            bit = (batch.pair_hashes() >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
            frequent = np.zeros(len(batch.words), bool)
            frequent[batch.places] = bitmap[bit >> 3] >> (bit & 7) & 1
            frequent[:-1] &= batch.words[1:] > 0
            places = np.flatnonzero(frequent)
            columns, goes_on = [batch.lang[places], batch.words[places]], np.ones(len(places), bool)
            for k in range(1, LONGEST):  # a column is 0 from where a part is abandoned
                goes_on &= frequent[places + k - 1]
                columns.append(np.where(goes_on, batch.words[places + k], 0))
            order = sort_places(columns, np.arange(len(places)))
            columns = [c[order] for c in columns]
            langs, new = pa.array(batch.langs, pa.string()), np.zeros(len(order), bool)
            new[:1] = True
            for size, column in enumerate(columns):
                new[1:] |= column[1:] != column[:-1]
                if size < 2:
                    continue
                first = np.flatnonzero(new)
                counts = np.diff(np.r_[first, len(order)])
                first, counts = first[column[first] > 0], counts[column[first] > 0]
                phrases = pc.binary_join_element_wise(*(batch.texts.take(pa.array(c[first])) for c in columns[1 : size + 1]), b" ")
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(pa.array(columns[0][first])),
                        phrases.cast(pa.string()),
                        pa.array(np.full(len(first), size), pa.int32()),
                        pa.array(counts, pa.int64()),
                    ],
                    ["lang", "phrase", "size", "n"],
                )

    return counted


def _bitmap(pairs: DataFrame) -> bytearray:
    """One bit for each value that the leading bits of the hashes in ``pair`` take."""
    bit = F.shiftrightunsigned("pair", 64 - PAIR_BITS) + 1  # Spark counts bits from 1
    blocks = pairs.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = bytearray(1 << PAIR_BITS - 3)
    for row in blocks.collect():
        begin = (row.block - 1) * len(row.bits)
        out[begin : begin + len(row.bits)] = row.bits
    return out


def _cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every phrase by its weakest cut into a first part ``l`` and a rest ``r``."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "size", "a", cut).select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"),
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    # whole-number division of decimals: exact, and wide enough for any count
    score = F.expr("(2000000BD * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    return (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")
    )


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: the highest count of a longer phrase that holds each phrase."""
    words = F.split("phrase", " ")

    def parts(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.col("size") - size + 1)
        return F.when(F.col("size") > size, F.transform(starts, lambda s: F.array_join(F.slice(words, s, F.lit(size)), " ")))

    held = F.flatten(F.array(*(F.coalesce(parts(size), F.array().cast("array<string>")) for size in range(2, LONGEST))))
    return phrases.select("lang", F.explode(held).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The phrases of two to four words that stick together most, per language.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, letters A to Z
    are lower-cased, and words are what spaces and tabs part. A phrase counts
    in every place within a piece; those found fewer than ``LEAST_COUNT`` times
    are left out. Its score is 2,000,000 times its count over the summed counts
    of the two parts it's cut into, at the cut with the lowest score. A phrase
    goes if a longer one of at least 0.8 times its count holds it.

    Returns the ``top`` phrases of each language (a null one is ``und``) by
    score, count and phrase: lang, rank, phrase, its count ``a``, those of its
    parts ``l`` and ``r``, the language's words ``n``, and score. Null and empty
    texts have no words; repeated rows count again.
    """
    scratch, context = Scratch(docs.sparkSession, "phrases"), docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    seen = texts.mapInArrow(_count_words_and_pairs, "lang string, word string, pair long, n long").groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
    seen = scratch.keep(seen.where((F.col("n") >= LEAST_COUNT) | (F.col("lang").isNotNull() & F.col("word").isNull())))
    pairs = context.broadcast(bytes(_bitmap(seen.where("pair IS NOT NULL"))))
    found = texts.mapInArrow(_count_phrases(pairs), "lang string, phrase string, size int, n long")
    phrases = scratch.keep(found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where(F.col("a") >= LEAST_COUNT))
    single = seen.where("word IS NOT NULL").select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("a"))
    scored = _cuts(phrases, single.union(phrases)).join(_inside_longer(phrases), ["lang", "phrase"], "left")
    alone = scored.where("longer IS NULL OR 100 * longer < 80 * a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of a language are among the best of each share of its phrases, so no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    alone = alone.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= top)
    best = Window.partitionBy("lang").orderBy(*order)
    totals = seen.where("pair IS NULL AND word IS NULL").select("lang", "n")
    return (
        alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
