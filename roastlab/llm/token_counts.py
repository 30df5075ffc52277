"""Token counts of texts, by a tokenizer compiled to finite-state transducers.

Reads the JSON file of a BPE tokenizer that marks word ends, and counts the
tokens that it would produce without producing them. Two transducers run in
series:

* The splitter finds where pieces (contractions, runs of letters, single
  numbers, runs of other marks) begin. Each character stands for a map from
  state to state. There are few such maps, and any two compose to another, so
  a table of compositions lets the maps of many chunks of text be built side by
  side and then be combined by a parallel prefix scan.
* The merger reads the bytes of a piece, and each transition says by how many
  tokens the best split of what has been read grew. A list of tokens is what
  BPE makes of a text exactly if no two neighbours would have merged across
  their border; so the merger's state holds, for every token that may still be
  under way, the token before it. Transitions are compiled when first needed.
  The end of a piece always leads back to the start, so pieces are counted
  apart and each distinct one only once.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastlab.llm.texts import by_size, unused

# Text counted at a time; pieces and transducer states that a worker remembers.
BATCH_BYTES = 2 << 20
REMEMBERED_PIECES = 400_000
REMEMBERED_STATES = 250_000
_CHUNK = 128

# The pattern whose matches are the pieces; the splitter below is built for it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters as the splitter sees them: the last two are apostrophes that may
# begin a contraction of one or two more letters.
_SPACE, _LETTER, _NUMBER, _MARK, _SHORT, _LONG = range(6)
# Its states: between pieces, in a run of letters or marks, in a contraction.
_BETWEEN, _IN_LETTERS, _IN_MARKS, _ONE_MORE, _TWO_MORE = range(5)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other mark, for every code point that Python's Unicode tables know."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _MARK) for c in range(sys.maxunicode + 1)], np.uint8)
    table[[*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return table


def _next(state: int, symbol: int) -> tuple[int, bool]:
    """The splitter's next state, and whether a piece begins at the symbol."""
    if state == _TWO_MORE:
        return _ONE_MORE, False
    if state == _ONE_MORE:
        return _BETWEEN, False
    if symbol in (_SPACE, _NUMBER):
        return _BETWEEN, symbol == _NUMBER
    if symbol == _LETTER:
        return _IN_LETTERS, state != _IN_LETTERS
    if symbol == _MARK or state == _IN_MARKS:  # an apostrophe in a run of marks begins no contraction
        return _IN_MARKS, state != _IN_MARKS
    return (_ONE_MORE if symbol == _SHORT else _TWO_MORE), True


@lru_cache(maxsize=1)
def _maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps from state to state that texts stand for, and how they compose.

    Returns the maps by number, the identity first; the number of each map
    followed by a symbol; and that of each map followed by another.
    """
    symbols = [tuple(_next(state, symbol)[0] for state in range(5)) for symbol in range(6)]
    known = [tuple(range(5))]
    for done in known:  # grows while it is read
        for symbol in symbols:
            longer = tuple(symbol[state] for state in done)
            if longer not in known:
                known.append(longer)

    def after(others: list[tuple]) -> np.ndarray:
        return np.array([[known.index(tuple(b[state] for state in a)) for b in others] for a in known], np.uint8)

    return np.array(known, np.uint8), after(symbols), after(known)


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Whether a piece begins, for each code point of a text."""
    symbols = _kinds()[codes]
    mark = np.flatnonzero(codes == ord("'"))
    ahead = np.r_[codes, 0, 0]
    one, two = ahead[mark + 1], ahead[mark + 2]
    symbols[mark[np.isin(one, [*map(ord, "stmd")])]] = _SHORT
    for a, b in ("re", "ve", "ll"):
        symbols[mark[(one == ord(a)) & (two == ord(b))]] = _LONG

    maps, then_symbol, then_map = _maps()
    n, chunks = len(codes), -(-len(codes) // _CHUNK)
    columns = np.full(chunks * _CHUNK, _SPACE, np.uint8)
    columns[:n] = symbols
    columns = np.ascontiguousarray(columns.reshape(chunks, _CHUNK).T)
    total = np.zeros(chunks, np.uint8)  # the map of each chunk
    for column in columns:
        total = then_symbol[total, column]
    step = 1
    while step < chunks:  # now of all chunks up to each one
        total[step:] = then_map[total[:-step], total[step:]]
        step *= 2
    state = maps[np.r_[np.uint8(0), total[:-1]], _BETWEEN]
    moves = [[_next(state, symbol) for state in range(5)] for symbol in range(6)]
    states, begins = np.array(moves, np.uint8)[..., 0], np.array(moves, bool)[..., 1]
    found = np.empty(columns.shape, bool)
    for k, column in enumerate(columns):
        found[k] = begins[column, state]
        state = states[column, state]
    return found.T.ravel()[:n]


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - printable))}


class TokenCounter:
    """The merger of one tokenizer file, and the counts of the pieces met so far.

    Merges must be in the order of training: what a merge joins was made by
    earlier ones.
    """

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        model = file["model"]
        patterns = [p["pattern"].get("Regex") for p in file["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or patterns != [PIECES]:
            raise ValueError("not a BPE tokenizer that marks word ends and splits texts by the known pattern")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in file["added_tokens"]) or r"(?!)")
        tokens = model["vocab"]
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = tokens[left], tokens[right]
            self._rank[a, b] = rank
            self._parts[tokens[left + right]] = a, b, rank
        # a trie of the tokens; 256 is added to a byte that ends a word
        self._child: dict[tuple[int, int], int] = {}
        self._token, self._inner = [-1], [True]
        byte = _byte_of_letter()
        for text, token in tokens.items():
            ends = text.endswith("</w>")
            path = [byte[letter] for letter in (text[:-4] if ends else text)]
            path[-1] += 256 * ends
            node = 0
            for symbol in path:
                self._inner[node] = True
                if (node, symbol) not in self._child:
                    self._child[node, symbol] = len(self._token)
                    self._token.append(-1)
                    self._inner.append(False)
                node = self._child[node, symbol]
            self._token[node] = token
        self._whole = {t: self._stay_apart(a, b, rank) for t, (a, b, rank) in self._parts.items()}
        self._apart: dict[tuple[int, int], bool] = {}
        self._known: dict[bytes, int] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        start = ((0, -1, 0),)
        self._states, self._number = [start], {start: 0}
        self._moves: dict[int, tuple[int, int]] = {}
        self._apart.clear()

    def _edge(self, token: int, side: int, until: float) -> Iterator[tuple[int, float]]:
        """The tokens that stand at one edge of a token while it is built, each with the merge that ends it."""
        yield token, until
        while token in self._parts:
            until = self._parts[token][2]
            token = self._parts[token][side]
            yield token, until

    def _stay_apart(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Whether no merge joins parts of two neighbours before both are built; of equal merges the left one comes first."""
        right = list(self._edge(b, 0, until))
        for x, x_ends in self._edge(a, 1, until):
            for y, y_ends in right:
                rank = self._rank.get((x, y))
                if rank is not None and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The state after a symbol, and by how many tokens the best split grows.

        A state lists, for each token that may be under way, its place in the
        trie, the token before it, and how many tokens fewer there are up to
        its begin than up to here.
        """
        under_way, last, grown = [], -1, 0
        for node, before, count in self._states[state]:
            node = self._child.get((node, symbol))
            if node is None:
                continue
            token = self._token[node]
            if token >= 0 and self._whole.get(token, True):
                if before >= 0 and (before, token) not in self._apart:
                    self._apart[before, token] = self._stay_apart(before, token)
                if before < 0 or self._apart[before, token]:
                    last, grown = token, count + 1
            if self._inner[node]:
                under_way.append((node, before, count))
        if symbol >= 256:
            after = 0
        else:
            found = (*((node, before, count - grown) for node, before, count in under_way), (0, last, 0))
            after = self._number.setdefault(found, len(self._states))
            if after == len(self._states):
                self._states.append(found)
        self._moves[state << 9 | symbol] = after, grown
        return after, grown

    def _count(self, piece: bytes) -> int:
        """Tokens of one piece: the sum of what its transitions emit."""
        if len(self._states) > REMEMBERED_STATES:
            self._forget_states()
        state = count = 0
        for symbol in (*piece[:-1], piece[-1] + 256):
            state, grown = self._moves.get(state << 9 | symbol) or self._compile(state, symbol)
            count += grown
        return count

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece; each distinct piece runs through the merger once."""
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        for piece in set(pieces).difference(self._known):
            self._known[piece] = self._count(piece)
        return np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))

    def count_tokens(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; the names of special tokens count as one token each."""
        parts, ends, special = [], [], np.zeros(len(texts), np.int64)
        length = 0
        for row, text in enumerate(texts):
            between = self.special.split(text)
            special[row] = len(between) - 1
            for part in between:
                # lower case letter by letter: a final sigma is a sigma like any other
                parts.append(unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower())
                length += len(parts[-1]) + 1
            ends.append(length)
        codes = np.frombuffer("\n".join([*parts, ""]).encode("utf-32-le"), np.uint32)
        begins = piece_starts(codes)
        solid = _kinds()[codes] != _SPACE
        widths = np.where(solid, 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF), 0)
        data = codes[solid].tobytes().decode("utf-32-le").encode()
        cuts = [*(np.cumsum(widths) - widths)[begins].tolist(), len(data)]
        emitted = self.counts([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
        up_to = np.r_[0, np.cumsum(emitted)][np.searchsorted(np.flatnonzero(begins), ends)]
        return np.diff(up_to, prepend=0) + special


_loaded: dict[int, TokenCounter] = {}


def _counter(file) -> TokenCounter:
    """The merger of a broadcast tokenizer file, made once per worker."""
    if file.value[0] not in _loaded:
        _loaded.clear()
        _loaded[file.value[0]] = TokenCounter(file.value[1])
    return _loaded[file.value[0]]


def count_tokens(
    docs: DataFrame, tokenizer_json: str, text_column: str = "text", count_column: str = "n_tokens"
) -> DataFrame:
    """Add the number of tokens of every text, given the contents of a tokenizer file.

    All rows and columns stay; a column named ``count_column`` is replaced.
    Null and empty texts have no tokens. Begin and end tokens aren't counted,
    but the name of a special token inside a text is one token.
    """
    spark: SparkSession = docs.sparkSession
    TokenCounter(tokenizer_json)  # an unknown kind of tokenizer fails here
    file = spark.sparkContext.broadcast((hash(tokenizer_json), tokenizer_json))
    kept = docs.drop(count_column)
    (text,) = unused(kept, "text_to_count")
    schema = T.StructType([*kept.schema.fields, T.StructField(count_column, T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(file)
        for whole in batches:
            for batch in by_size(whole, text, BATCH_BYTES):
                *columns, texts = batch.columns
                counts = counter.count_tokens([t or "" for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], schema.names)

    return docs.select(*kept.columns, F.col(text_column).cast("string").alias(text)).mapInArrow(counted, schema)
