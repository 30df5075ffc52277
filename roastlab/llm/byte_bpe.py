"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

A text is first split into pieces: contractions, runs of letters, of numbers
or of other marks, each with at most one space before it, and runs of white
space. Whether a piece begins at a character depends on the state that the
characters before it leave, so each character stands for a function from state
to state. Composing functions is associative: the functions of many short
blocks are composed side by side, then those of the blocks, and no regular
expression runs. Each distinct piece is merged once and then looked up.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastlab.llm.texts import by_size

# Text encoded at a time, and pieces whose tokens a worker remembers.
BATCH_BYTES = 2 << 20
REMEMBERED_PIECES = 400_000
# Pieces of more bytes are merged on their own: side by side, each pair of
# tokens that merges somewhere in a piece would cost a pass over all of it.
LONG_PIECE = 512
_BLOCK = 128

# What a character is, given its class and what follows it.
_LETTER, _NUMBER, _OTHER, _SPACES, _PREFIX, _LAST_SPACE, _SHORT, _LONG = range(8)
# Where a character leaves the text: inside a run of the first four kinds,
# behind a space that belongs to the next run, between pieces, or with one or
# two characters of a contraction to come.
_RUN_SPACES, _AFTER_PREFIX, _CLOSED, _ONE_MORE, _TWO_MORE = 3, 4, 5, 6, 7

_WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[_WHITE_SPACE] = _SPACES
    return table


@lru_cache(maxsize=1)
def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, by ``8 * symbol + state``; symbols from 8 on begin a text."""
    after, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol in range(8):
        after[symbol] = [_LETTER, _NUMBER, _OTHER, _RUN_SPACES, _AFTER_PREFIX, _CLOSED, _ONE_MORE, _TWO_MORE][symbol]
        if symbol <= _SPACES:
            begins[symbol, symbol] = False
        if symbol in (_LETTER, _NUMBER, _OTHER):
            begins[symbol, _AFTER_PREFIX] = False
        if symbol in (_SHORT, _LONG):  # an apostrophe among other marks begins no contraction
            after[symbol, [_OTHER, _AFTER_PREFIX]] = _OTHER
            begins[symbol, [_OTHER, _AFTER_PREFIX]] = False
        after[8 + symbol] = after[symbol, _CLOSED]
        after[symbol, [_ONE_MORE, _TWO_MORE]] = _CLOSED, _ONE_MORE
        begins[symbol, [_ONE_MORE, _TWO_MORE]] = False
    return after, begins.ravel()


@lru_cache(maxsize=1)
def _four_at_once() -> np.ndarray:
    """The composed function of every four symbols in a row, by ``8 * (four hex digits) + state``."""
    function = _transitions()[0]
    for _ in range(2):  # function[j][function[i]] for every i, then j
        n = len(function)
        function = function[np.arange(n)[None, :, None], function[:, None, :]].reshape(n * n, 8)
    return function.ravel()


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces begin in the code points of texts laid end to end."""
    n = len(codes)
    symbols = _classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    follows = np.where(first[1:] | (np.arange(1, n + 1) == n), _SPACES, np.r_[symbols[1:], _SPACES])
    last = (symbols == _SPACES) & (follows != _SPACES)
    mark = np.flatnonzero(codes == ord("'"))
    ahead = np.r_[codes, 0, 0]
    one, two = ahead[mark + 1], ahead[mark + 2]
    inside = ~first[mark + 1]
    long = np.zeros(len(mark), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= inside & ~first[np.minimum(mark + 2, n)]
    symbols[mark[inside & np.isin(one, [*map(ord, "stmd")])]] = _SHORT
    symbols[mark[long]] = _LONG
    symbols[last] = np.where(codes[last] == 0x20, _PREFIX, _LAST_SPACE)
    symbols[first[:n]] += 8
    return np.flatnonzero(_scan(symbols))


def _scan(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each symbol, by composing transition functions."""
    (after, begins), fours = _transitions(), _four_at_once()
    after = after.ravel()
    n, rows = len(symbols), -(-len(symbols) // _BLOCK)
    columns = np.zeros((_BLOCK, rows), np.int32)
    columns.T.flat[:n] = symbols
    columns *= 8
    total = np.tile(np.arange(8, dtype=np.uint8)[:, None], rows)  # of each block: state before -> state after
    for a, b, c, d in columns.reshape(-1, 4, rows):
        total = fours.take(((a * 16 + b) * 16 + c) * 16 + d + total)
    step = 1
    while step < rows:  # now of all blocks up to each one
        total[:, step:] = np.take_along_axis(total[:, step:], total[:, :-step].astype(np.intp), 0)
        step *= 2
    state = np.r_[np.uint8(_CLOSED), total[_CLOSED, :-1]]
    found = np.empty((_BLOCK, rows), bool)
    for k, column in enumerate(columns):
        at = column + state
        found[k] = begins.take(at)
        state = after.take(at)
    return found.T.ravel()[:n]


class Vocabulary:
    """Tokens by rank, and the token ids of pieces met so far, as bytes of int32.

    Ranks must grow with merging, as in every trained vocabulary: a token's
    parts have lower ranks than the token. All places of a piece's best pair
    can then be merged in one step.
    """

    def __init__(self, rank_lines: list[bytes]):
        pairs = [line.split() for line in rank_lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._rank_of = joined = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self._pairs = np.array(sorted(joined))
        self._joined = np.array([joined[pair] for pair in self._pairs.tolist()])
        self._known: dict[bytes, bytes] = {}

    def tokens(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece; pieces not met before are merged together first."""
        if len(self._known) >= REMEMBERED_PIECES:
            self._known.clear()
        new = set(pieces) - self._known.keys()
        long = {piece for piece in new if len(piece) > LONG_PIECE}
        short = list(new - long)
        self._known.update(zip(short, self._merged(short), strict=True))
        self._known.update((piece, self._merged_alone(piece)) for piece in long)
        return list(map(self._known.__getitem__, pieces))

    def _merged_alone(self, piece: bytes) -> bytes:
        """Merge one piece, its pair of lowest rank first, by a heap of the pairs."""
        n = len(piece)
        ids = [*self._bytes[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pairs = [(rank, at) for at in range(n - 1) if (rank := self._rank_of.get(ids[at] << 32 | ids[at + 1])) is not None]
        heapify(pairs)
        while pairs:
            rank, at = heappop(pairs)
            right = after[at]
            # the place may have been merged, or have other neighbours since
            if ids[at] < 0 or ids[right] < 0 or self._rank_of.get(ids[at] << 32 | ids[right]) != rank:
                continue
            ids[at], ids[right] = rank, -1
            after[at] = after[right]
            before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and ids[after[left]] >= 0:
                    rank = self._rank_of.get(ids[left] << 32 | ids[after[left]])
                    if rank is not None:
                        heappush(pairs, (rank, left))
        return np.array([token for token in ids if token >= 0], np.int32).tobytes()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins to; the largest integer if there is none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._joined[at], np.iinfo(np.int64).max)

    def _merged(self, pieces: list[bytes]) -> list[bytes]:
        """Merge all pieces side by side: in each step, every piece joins its pair of lowest rank."""
        out = [b""] * len(pieces)
        ids = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        none = np.iinfo(np.int64).max
        while len(ids):
            joined = np.full(len(ids), none)
            joined[:-1] = np.where(owner[1:] == owner[:-1], self._ranks_of(ids[:-1], ids[1:]), none)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.r_[first, len(ids)])
            best = np.minimum.reduceat(joined, first)
            done = best == none
            data = ids[np.repeat(done, sizes)].astype(np.int32).tobytes()
            ends = 4 * np.cumsum(sizes[done])
            for piece, end, size in zip(owner[first[done]].tolist(), ends.tolist(), sizes[done].tolist(), strict=True):
                out[piece] = data[end - 4 * size : end]
            merge = (joined == np.repeat(best, sizes)) & (joined != none)
            # of overlapping places, as in a run of one token, take every second from the left
            at = np.arange(len(ids))
            since = at - np.maximum.accumulate(np.where(merge & ~np.r_[False, merge[:-1]], at, 0))
            merge &= since % 2 == 0
            ids = np.where(merge, joined, ids)
            stay = ~np.r_[False, merge[:-1]] & np.repeat(~done, sizes)
            ids, owner = ids[stay], owner[stay]
        return out


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(rank_lines) -> Vocabulary:
    """The vocabulary of a broadcast, made once per worker."""
    if rank_lines.id not in _loaded:
        _loaded.clear()
        _loaded[rank_lines.id] = Vocabulary(rank_lines.value)
    return _loaded[rank_lines.id]


def read_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file: lines of a token in base64 and its rank, 256 single bytes included."""
    with open(path, "rb") as file:
        return _Ranks(spark.sparkContext.broadcast(file.readlines()), path)


class _Ranks:
    def __init__(self, lines, path: str):
        self._lines, self.id = lines, path

    @property
    def value(self) -> list[bytes]:
        return self._lines.value


Batches = Iterator[pa.RecordBatch]


def _encoded(batches: Batches, ranks: _Ranks) -> Batches:
    """From (id, text) to (id, ids, offsets), in small batches."""
    known = _vocabulary(ranks)
    for whole in batches:
        for batch in by_size(whole, "text", BATCH_BYTES):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            joined = "".join(texts)
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            begins = piece_starts(codes, np.r_[0, ends[:-1]]) if len(codes) else np.zeros(0, np.intp)
            data = joined.encode()
            widths = 1 + (codes > 0x7F).astype(np.uint8) + (codes > 0x7FF) + (codes > 0xFFFF)
            cuts = [*(np.cumsum(widths, dtype=np.int64) - widths)[begins].tolist(), len(data)]
            parts = known.tokens([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
            ids = np.frombuffer(b"".join(parts), np.int32)
            counts = np.r_[0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)]
            rows = np.r_[0, counts[np.searchsorted(begins, ends)]]
            places = np.r_[0, np.cumsum(known.lengths[ids])]
            offsets = places[:-1] - np.repeat(places[rows[:-1]], np.diff(rows))
            lists = [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(x, pa.int32())) for x in (ids, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "ids", "offsets"])


def _decoded(batches: Batches, ranks: _Ranks) -> Batches:
    """Add the bytes that ``ids`` stand for, each token copied to its place in ``offsets``."""
    known = _vocabulary(ranks)
    for batch in batches:
        out = []
        for ids, offsets in zip(batch.column("ids"), batch.column("offsets"), strict=True):
            token, place = np.asarray(ids.values), np.asarray(offsets.values)
            source = np.repeat(known.begins[token] - place, known.lengths[token])
            out.append(known.pool[source + np.arange(len(source))].tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])


def encode(
    docs: DataFrame, ranks: _Ranks, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """Token ids of every text.

    Returns one row per input row: the id column, ``ids`` and ``offsets``, the
    byte of the text at which each token begins. Null and empty texts have no
    tokens. Strings that name special tokens are ordinary text. With
    ``decoded`` the ids are decoded again in the same pass, into a column of
    that name, to prove the round trip.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(
            lambda batches: _decoded(_encoded(batches, ranks), ranks) if decoded else _encoded(batches, ranks),
            f"id {kind}, ids array<int>, offsets array<int>" + ", decoded binary" * decoded,
        )
        .withColumnRenamed("id", id_column)
    )


def decode(encoded: DataFrame, ranks: _Ranks) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of ``encode`` stand for."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda batches: _decoded(batches, ranks), f"{columns}, decoded binary")
