r"""Formatting of conversations with a compiled, sandboxed template.

A template holds text, ``{{ values }}`` and ``{% tags %}``: ``for``, ``if`` /
``elif`` / ``else`` and ``generation``, which marks what a model learns to
write. Values are strings, names, their fields, ``+``, ``==``, ``!=``,
``and``, ``or``, ``not`` and the filter ``escape``; nothing can be called or
imported. The template is parsed into a syntax tree, constant parts are
computed once, and each node becomes a Python closure.

Control strings inside a text get a backslash after their first character,
and backslashes are doubled, so a text can't imitate a turn and can be read
back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
CHAT_TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}[INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}"
)

_SPECIAL = re.compile("|".join(map(re.escape, ("\\", *CONTROLS))))
_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[+|.()]))")
_KEYWORDS = {"and", "or", "not", "in"}


def escape(text: str) -> str:
    """The text with its control strings broken up."""
    return _SPECIAL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given: every backslash goes, but for one that another precedes."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class TemplateError(ValueError):
    """The template isn't valid."""


@dataclass
class Constant:
    value: object


@dataclass
class Name:
    path: tuple[str, ...]


@dataclass
class Operation:
    """An operator or a filter with its operands."""

    kind: str
    parts: list


@dataclass
class Loop:
    name: str
    items: object
    body: list


@dataclass
class Choice:
    branches: list[tuple[object, list]]


@dataclass
class Generation:
    body: list


_OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
    "escape": escape,
}


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def whole(self):
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return value

    def either(self, levels: tuple = (("or",), ("and",), ("==", "!="), ("+",))):
        if not levels:
            return self.filtered()
        if levels[0] == ("==", "!=") and self.take("not"):
            return fold(Operation("not", [self.either(levels)]))
        left = self.either(levels[1:])
        while kind := self.take(*levels[0]):
            left = fold(Operation(kind, [left, self.either(levels[1:])]))
        return left

    def filtered(self):
        value = self.value()
        while self.take("|"):
            if not self.take("escape"):
                raise TemplateError("the only filter is escape")
            value = fold(Operation("escape", [value]))
        return value

    def value(self):
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
            return value
        if not self.tokens:
            raise TemplateError("a value is missing")
        token = self.tokens.pop(0)
        if token[0] in "'\"":
            return Constant(token[1:-1])
        path = [token]
        while self.take("."):
            path.append(self.tokens.pop(0) if self.tokens else "")
        if not all(p.isidentifier() and not p.startswith("_") and p not in _KEYWORDS for p in path):
            raise TemplateError(f"{'.'.join(path)!r} isn't a name")
        return Name(tuple(path))


def fold(node):
    """Compute an operation whose operands are all constants."""
    if isinstance(node, Operation) and all(isinstance(p, Constant) for p in node.parts):
        return Constant(_OPERATIONS[node.kind](*(p.value for p in node.parts)))
    return node


def parse(template: str) -> list:
    """The syntax tree of a template, constants folded."""
    parts = [p for p in _PARTS.split(template) if p]
    nodes, ended = _nodes(parts, ())
    assert not ended
    return nodes


def _nodes(parts: list[str], ends: tuple[str, ...]) -> tuple[list, str]:
    """Nodes up to a tag that starts with one of ``ends``, and that tag."""
    nodes: list = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            node = _Expression(part[2:-2]).whole()
        elif not part.startswith("{%"):
            node = Constant(part)
        else:
            tag = part[2:-2].strip()
            word = tag.split(None, 1)[0] if tag else ""
            if word in ends:
                return nodes, tag
            node = _tag(word, tag, parts)
        if isinstance(node, Constant) and nodes and isinstance(nodes[-1], Constant):
            nodes[-1] = Constant(str(nodes[-1].value) + str(node.value))
        elif isinstance(node, list):
            nodes += node
        else:
            nodes.append(node)
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return nodes, ""


def _tag(word: str, tag: str, parts: list[str]):
    if word == "generation":
        return Generation(_nodes(parts, ("endgeneration",))[0])
    if word == "for" and (found := re.fullmatch(r"for\s+([A-Za-z]\w*)\s+in\s+(.+)", tag, re.DOTALL)):
        return Loop(found[1], _Expression(found[2]).whole(), _nodes(parts, ("endfor",))[0])
    if word == "if":
        branches, condition = [], _Expression(tag[2:]).whole()
        while True:
            body, ended = _nodes(parts, ("elif", "else", "endif"))
            if not isinstance(condition, Constant) or condition.value:
                branches.append((condition, body))
            if ended == "endif":
                break
            condition = _Expression(ended[4:]).whole() if ended.startswith("elif") else Constant(True)
        if branches and isinstance(branches[0][0], Constant):
            return branches[0][1]  # always taken
        return Choice(branches)
    raise TemplateError(f"unknown tag {tag!r}")


@dataclass
class _Page:
    """What a rendering has written, and which of its parts are generation."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)


def _value(node) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        first, *rest = node.path

        def look_up(names: dict):
            value = names.get(first)
            for key in rest:
                value = value.get(key) if isinstance(value, dict) else None
            return "" if value is None else value

        return look_up
    operands = [_value(p) for p in node.parts]
    apply = _OPERATIONS[node.kind]
    return lambda names: apply(*(operand(names) for operand in operands))


def _writer(nodes: list) -> Callable[[dict, _Page], None]:
    steps = [_write(node) for node in nodes]

    def write_all(names: dict, page: _Page) -> None:
        for step in steps:
            step(names, page)

    return write_all


def _write(node) -> Callable[[dict, _Page], None]:
    if isinstance(node, Loop):
        items, body, name = _value(node.items), _writer(node.body), node.name

        def loop(names: dict, page: _Page) -> None:
            for item in items(names):
                body({**names, name: item}, page)

        return loop
    if isinstance(node, Choice):
        branches = [(_value(condition), _writer(body)) for condition, body in node.branches]

        def choose(names: dict, page: _Page) -> None:
            for condition, body in branches:
                if condition(names):
                    return body(names, page)

        return choose
    if isinstance(node, Generation):
        body = _writer(node.body)

        def generate(names: dict, page: _Page) -> None:
            start = len(page.parts)
            body(names, page)
            page.spans.append((start, len(page.parts)))

        return generate
    value = _value(node)
    return lambda names, page: page.parts.append(str(value(names)))


def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the rendered text and its generation spans, in characters."""
    write = _writer(parse(template))

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        page = _Page()
        write(names, page)
        places = [0]
        for part in page.parts:
            places.append(places[-1] + len(part))
        return "".join(page.parts), [(places[a], places[b]) for a, b in page.spans]

    return render


def format_conversations(
    conversations: DataFrame, template: str = CHAT_TEMPLATE, id_column: str = "conv_id",
    turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """Render each conversation, its rows in the order of their turns.

    Returns one row per conversation: the id column, ``formatted`` and
    ``loss_spans``, the (start, end) characters that a model learns to write.
    Null roles and texts read as empty. Rows of the same turn, repeated rows
    too, all count, in the order of role and text; a null turn comes first. A
    conversation is one training example and is rendered in one task.
    """
    parse(template)  # fail before any job runs

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            pages = [render({"turns": turns}) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in pages]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in pages], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["id", "formatted", "loss_spans"],
            )

    kind = conversations.schema[id_column].dataType.simpleString()
    turns = F.struct(F.col(turn_column).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                                                        for c, n in ((role_column, "role"), (text_column, "text"))))
    return (
        conversations.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turns)).alias("turns"))
        .mapInArrow(rendered, f"id {kind}, formatted string, loss_spans array<struct<start int, end int>>")
        .withColumnRenamed("id", id_column)
    )


_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``CHAT_TEMPLATE`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with ``CHAT_TEMPLATE`` and read them back from the output.

    Per conversation: ``n_turns``, a digest of its roles and texts, and size
    and digest of the text that a model learns to write.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, formatted, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_turns(formatted)
                loss = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((key, len(turns), sha256(told.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(formatted)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return format_conversations(conversations).mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
