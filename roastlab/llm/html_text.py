"""Visible text of web pages, rendered with their layout.

A page is read into a tree, with the end tags that HTML lets authors leave
out implied. Rendering then walks the tree, however deep it is: blocks start
new lines, paragraphs and headings stand apart, lists are marked and indented,
table cells line up in columns, and what a browser would not show is left out.
Long table cells are wrapped, and no line is indented or padded by more than a
fixed width, so the text stays in proportion to the page.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from textwrap import TextWrapper

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag runs to the next ">" outside quoted values, or to the end of the page.
# Whatever follows "<" and a letter matches, so no page makes the search start over.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*)(>|\Z)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("script style head title template noscript iframe noembed noframes datalist object audio video canvas svg".split())
# Blocks with a blank line before and after, and those that only start a line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = APART | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup"
    " html legend li main menu nav option section summary tr td th tbody thead tfoot search".split()
)
# What a head can hold; any other tag ends it, as does text.
_IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
_CELLS = frozenset(["td", "th"])
_ROW_GROUPS = frozenset("tbody thead tfoot".split())
_LISTS = frozenset("ul ol menu".split())
_QUOTED = frozenset(["blockquote", "dd"])
# An opening tag closes the open elements named here, up to the scope after them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(_ROW_GROUPS, (_ROW_GROUPS | {"tr", "td", "th", "caption"}, {"table"})),
    "body": ({"head"}, {"html"}),
}
_CLOSES_P = BLOCKS - {"html", "body", "td", "th", "tr", "option", "caption", "legend"} - _ROW_GROUPS
_P_SCOPE = frozenset("table td th caption button object html".split())

# Characters after which a table cell is wrapped, before which the last column
# of a row begins, and levels of lists and quotes that are marked and indented.
CELL_WIDTH = 60
TABLE_WIDTH = 160
MOST_INDENTS = 20

_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_CONDITIONAL = re.compile(r"@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}|/\*.*?\*/", re.DOTALL)
_DISPLAY = re.compile(r"(?:^|;)display:([a-z-]+)")
_VISIBILITY = re.compile(r"(?:^|;)visibility:([a-z-]+)")


class Element:
    """A tag, its attributes, and its children: elements and strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        """The attribute's value, empty if it has none; None without the attribute."""
        for found, *values in _ATTRIBUTE.findall(self.attributes):
            if found.lower() == name:
                return unescape("".join(values))
        return None

    def number(self, name: str, least: int, most: int, default: int = 1) -> int:
        """The attribute's value as a whole number within bounds."""
        value = self.attribute(name) or ""
        return min(max(int(value), least), most) if re.fullmatch(r"-?[0-9]{1,9}", value) else default

    def shows(self, inherited: bool, rules: dict[str, str]) -> bool | None:
        """Whether the element's own text is visible; None if it takes no part in the page at all."""
        if self.tag in HIDDEN:
            return None
        if not self.attributes:
            return inherited
        names = [f".{name}" for name in (self.attribute("class") or "").split()] + [f"#{self.attribute('id')}"] if rules else []
        style = ";".join([*(rules.get(name, "") for name in names), _plain_style(self.attribute("style") or "")])
        display, visibility = _DISPLAY.findall(style), _VISIBILITY.findall(style)
        if display[-1] == "none" if display else self.attribute("hidden") is not None:
            return None
        return visibility[-1] == "visible" if visibility else inherited


def _plain_style(style: str) -> str:
    return re.sub(r"\s", "", style).lower()


def style_rules(style: str) -> dict[str, str]:
    """What a style sheet says of single classes and ids; conditional rules are left out."""
    rules: dict[str, str] = {}
    for selectors, declared in _RULE.findall(_CONDITIONAL.sub("", style)):
        for selector in selectors.split(","):
            if re.fullmatch(r"\s*[.#][\w-]+\s*", selector):
                rules[selector.strip()] = f"{rules.get(selector.strip(), '')};{_plain_style(declared)}"
    return rules


def parse(page: str) -> tuple[Element, dict[str, str]]:
    """The tree of a page, and the rules of its style sheets; any input gives a tree."""
    root, styles = Element("html"), []
    open_elements = [root]
    places: dict[str, list[int]] = {}  # of the open elements, by tag

    def innermost(tags) -> int:
        return max((places[tag][-1] for tag in tags if places.get(tag)), default=0)

    def close(tags, scope) -> bool:
        """Close down to the innermost open element of ``tags``, unless one of ``scope`` is nearer."""
        place = innermost(tags)
        if not place or place < innermost(scope):
            return False
        while len(open_elements) > place:
            places[open_elements.pop().tag].pop()
        return True

    def end_head() -> None:
        if open_elements[-1].tag == "head":
            close({"head"}, ())

    def add_text(text: str) -> None:
        if text.strip(" \t\n\f\r"):
            end_head()
        open_elements[-1].children.append(text)

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        end = token.start() if token else len(page)
        if end > at:
            add_text(unescape(page[at:end]))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue  # a comment or a declaration
        if not token[4]:  # the page ends within the tag, which stays text
            add_text(unescape(token[0]))
            break
        tag = token[2].lower()
        if token[1]:
            close({tag}, {"table"} if tag not in _ROW_GROUPS | {"table", "tr", "td", "th", "caption", "body", "html"} else ())
            continue
        if tag == "html":
            continue
        if tag not in _IN_HEAD:
            end_head()
        if tag in _CLOSES_P:
            close({"p"}, _P_SCOPE)
        if tag in IMPLIED_END:
            while close(*IMPLIED_END[tag]):
                pass
        element = Element(tag, token[3])
        open_elements[-1].children.append(element)
        if tag in RAW_TEXT:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            element.children.append(unescape(page[at : closing.start() if closing else len(page)]))
            at = closing.end() if closing else len(page)
            if tag == "style":
                styles += element.children
        elif tag not in VOID:
            places.setdefault(tag, []).append(len(open_elements))
            open_elements.append(element)
    return root, style_rules("".join(styles))


class _Lines:
    """Lines of text under construction, with one blank line where blocks stand apart."""

    def __init__(self):
        self.lines: list[str] = []
        self.indents: list[list[str]] = []  # of each level: what stands before its next line, and before later ones
        self._inline: list[str] = []
        self._apart = False

    def text(self, text: str) -> None:
        self._inline.append(text)

    def end_line(self, keep_spaces: bool = False) -> None:
        if not self._inline:
            return
        text, self._inline = "".join(self._inline), []
        if keep_spaces:
            self.add(text.strip("\n").split("\n") if text.strip() else [])
        else:
            self.add([line for line in (" ".join(part.split()) for part in text.split("\r")) if line])

    def add(self, lines: list[str]) -> None:
        if lines and self._apart and self.lines:
            self.lines.append("")
        for line in lines:
            self._apart = False
            before = ""
            for level in self.indents[:MOST_INDENTS] if line else ():
                before += level[0]
                level[0] = level[1]
            self.lines.append(before + line)

    def stand_apart(self) -> None:
        self._apart = True


def _block(element: Element, rules: dict[str, str], shown: bool) -> list[str]:
    """The lines of what an element holds. Only the cells of tables are rendered by a further call."""
    out = _Lines()
    numbers: list[int] = []  # of the next item, per open list
    # elements on the way down: what is left of their children, and how they are rendered
    open_elements = [(element, iter(element.children), False, shown)]
    while open_elements:
        parent, children, keep_spaces, shown = open_elements[-1]
        child = next(children, None)
        if child is None:
            open_elements.pop()
            if open_elements and parent.tag in BLOCKS:
                out.end_line(keep_spaces)
                _leave(parent, open_elements[-1][0], out, numbers)
        elif isinstance(child, str):
            if shown:
                out.text(child if keep_spaces else child.replace("\r", " "))
        elif child.tag == "br":
            out.text("\n" if keep_spaces else "\r")
        elif (visible := child.shows(shown, rules)) is not None:
            if child.tag in BLOCKS:
                out.end_line(keep_spaces)
                _enter(child, parent, out, numbers)
            if child.tag == "table":
                out.add(_table(child, rules, visible))
                _leave(child, parent, out, numbers)
            else:
                open_elements.append((child, iter(child.children), keep_spaces or child.tag == "pre", visible))
    out.end_line()
    return out.lines


def _stands_apart(block: Element, parent: Element) -> bool:
    return block.tag in APART and not (block.tag in _LISTS and parent.tag == "li")


def _is_item(block: Element, parent: Element) -> bool:
    return block.tag == "li" and parent.tag in _LISTS


def _enter(block: Element, parent: Element, out: _Lines, numbers: list[int]) -> None:
    """Begin a block: stand apart, count and mark items, indent what is quoted."""
    if _stands_apart(block, parent):
        out.stand_apart()
    if block.tag in _LISTS:
        numbers.append(block.number("start", -(10**9), 10**9))
    elif _is_item(block, parent):
        mark = f"{numbers[-1]}. " if parent.tag == "ol" else "- "
        numbers[-1] += 1
        out.indents.append([mark, " " * len(mark)])
    elif block.tag in _QUOTED:
        out.indents.append(["  ", "  "])


def _leave(block: Element, parent: Element, out: _Lines, numbers: list[int]) -> None:
    if block.tag in _LISTS:
        numbers.pop()
    elif _is_item(block, parent) or block.tag in _QUOTED:
        out.indents.pop()
    if _stands_apart(block, parent):
        out.stand_apart()


def _rows(table: Element, rules: dict[str, str], shown: bool) -> tuple[list[list[tuple[Element, bool]]], Element]:
    """The visible cells of each row, and all else that the table holds."""
    rows, rest = [], Element("div")
    groups = [(table, shown)]
    for group, shown in groups:
        for child in group.children:
            if isinstance(child, str) or child.tag not in _ROW_GROUPS | {"tr"}:
                rest.children.append(child)
            elif (visible := child.shows(shown, rules)) is None:
                continue
            elif child.tag == "tr":
                cells = [c for c in child.children if not isinstance(c, str) and c.tag in _CELLS]
                rest.children += [c for c in child.children if isinstance(c, str) or c.tag not in _CELLS]
                rows.append([(c, s) for c in cells if (s := c.shows(visible, rules)) is not None])
            else:
                groups.append((child, visible))
    return rows, rest


def _table(table: Element, rules: dict[str, str], shown: bool) -> list[str]:
    """Rows whose cells begin where their column does; a caption and stray text come first.

    Cells that span columns or rows keep the columns after them in place.
    """
    rows, rest = _rows(table, rules, shown)
    grid: list[dict[int, list[str]]] = []  # of each row: the lines of its cells, by column
    widths: dict[int, int] = {}
    from_above: list[tuple[int, int, int]] = []  # columns that earlier cells still hold, from and to, and for how many rows
    for cells in rows:
        column, placed, below = 0, {}, [(first, end, n - 1) for first, end, n in from_above if n > 1]
        for cell, visible in cells:
            for first, end, _ in from_above:
                column = end if first <= column < end else column
            lines = [part for line in _block(cell, rules, visible) for part in (_WRAP.wrap(line) if len(line) > CELL_WIDTH else [line])]
            across, down = cell.number("colspan", 1, 1000), cell.number("rowspan", 1, 65534)
            placed[column] = lines
            widths[column] = max(widths.get(column, 0), 0 if across > 1 else min(max(map(len, lines), default=0), CELL_WIDTH))
            if down > 1:
                below.append((column, column + across, down - 1))
            column += across
        from_above = sorted(below)
        grid.append(placed)
    columns, begins = sorted(widths), [0]
    for column in columns:
        begins.append(min(begins[-1] + widths[column] + 2, TABLE_WIDTH))
    out = _block(rest, rules, shown)
    for placed in grid:
        for k in range(max(map(len, placed.values()), default=0)):
            line = ""
            for column, lines in placed.items():
                if k < len(lines) and lines[k]:
                    line = f"{line}  " if line else line
                    line = f"{line:<{begins[bisect_left(columns, column)]}}{lines[k]}"
            out.append(line.rstrip())
    return out


_WRAP = TextWrapper(CELL_WIDTH, expand_tabs=False, replace_whitespace=False, break_long_words=False, break_on_hyphens=False)


def visible_text(page: str | None) -> str:
    """The text that a reader of the page sees, in lines."""
    tree, rules = parse(page or "")
    # tables within tables take a few calls each; those are limited by memory only
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 4 * len(re.findall("<table", page or "", re.I))))
    return "\n".join(_block(tree, rules, True))


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``(id, text)`` of every page; a null or empty page has the empty text. Repeated rows stay repeated."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(map(visible_text, batch.column(1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "text"])

    kind = pages.schema[id_column].dataType.simpleString()
    return (
        pages.select(F.col(id_column).alias("id"), F.col(html_column).cast("string"))
        .mapInArrow(texts, f"id {kind}, text string").withColumnRenamed("id", id_column)
    )
