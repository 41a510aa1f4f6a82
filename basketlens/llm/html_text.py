"""Layout-aware text of HTML pages.

A tolerant tree builder supplies the tags that authors leave out, and a renderer
writes all visible text the way a page shows it: blocks apart, list items marked,
table cells aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketlens.session import ship_package
from basketlens.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style title template noscript iframe noembed noframes object audio video canvas svg select datalist".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center dd details dialog dir div dt fieldset figcaption footer form header html legend li main menu nav "
    "optgroup option search section summary tbody td tfoot th thead tr".split()
)
LISTS = frozenset("ul ol menu dir".split())
#: What may stand in a page's head; any other tag, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: What an opening tag closes, and the elements at which looking for it stops.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
#: Lists and tables nested deeper than this are laid out as plain blocks, as their indents would outgrow the text.
NESTED_LAYOUTS = 20
#: Table columns that would begin further right than this many characters are not aligned.
ALIGNED_WIDTH = 400

_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>|.*)", re.S)
_TAG = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
# A value is double-quoted, single-quoted or bare; a quote that nothing closes belongs to a bare value.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
_ATTRIBUTES = re.compile(rf"(?:[\s/]*+{_ATTRIBUTE})*+(?P<tail>[\s/]*+)>?", re.A)
_ATTRIBUTE = re.compile(_ATTRIBUTE, re.A)
_TELLING = re.compile("hidden|none|span", re.I)
_UNSEEN = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f\v]+")


class Node:
    __slots__ = ("tag", "children", "start", "columns", "rows")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.children: list[Node | str] = []
        self.start = self.columns = self.rows = 1
        if attributes:
            self.start = _number(attributes, "start")
            self.columns = min(max(_number(attributes, "colspan"), 1), 1000)
            self.rows = _number(attributes, "rowspan")


class OpenElements:
    """The elements that enclose the place being read, with the places of each tag."""

    def __init__(self, root: Node) -> None:
        self._nodes = [root]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._hidden: list[int] = []

    @property
    def last(self) -> Node:
        return self._nodes[-1]

    def has(self, tag: str) -> bool:
        return bool(self._places[tag])

    def push(self, node: Node) -> None:
        self._places[node.tag].append(len(self._nodes))
        if node.tag in HIDDEN:
            self._hidden.append(len(self._nodes))
        self._nodes.append(node)

    def pop(self) -> None:
        self._places[self._nodes.pop().tag].pop()
        if self._hidden and self._hidden[-1] == len(self._nodes):
            self._hidden.pop()

    def close(self, names: set[str], stops: set[str], within_hidden: bool = True) -> None:
        """Close the innermost open element of ``names``, unless one of ``stops`` encloses it first.

        ``within_hidden`` also stops at elements that never show, such as a template, so that these keep what they hold.
        """
        found = self._innermost(names)
        if not found or (within_hidden and self._hidden and self._hidden[-1] > found) or self._innermost(stops) > found:
            return
        while len(self._nodes) > found:
            self.pop()

    def _innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``; 0 if there is none."""
        innermost = 0
        for tag in tags:
            places = self._places.get(tag)
            if places and places[-1] > innermost:
                innermost = places[-1]
        return innermost


def _number(attributes: dict[str, str], name: str) -> int:
    found = re.match(r"\s*(\d{1,9})", attributes.get(name, ""))
    return int(found[1]) if found else 1


def _attributes(page: str, start: int, end: int) -> dict[str, str]:
    """Values of a tag's attributes by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(page, start, end):
        found.setdefault(m[1].lower(), m[m.lastindex] if m.lastindex > 1 else "")
    return found


def parse(page: str) -> Node:
    """Tree of a page, with missing start and end tags supplied and hidden elements left out."""
    root = Node("html")
    stack, at = OpenElements(root), 0
    while True:
        found = _TAG.search(page, at)
        if not found:
            _add_text(stack, page[at:])
            return root
        start = found.start()
        if start > at:
            _add_text(stack, page[at:start])
        if found[0] == "<!--":
            at = _COMMENT.match(page, start).end()
            continue
        if found[0][1] in "!?":
            at = page.find(">", start) + 1 or len(page)
            continue
        closing = found[0][1] == "/"
        named = _NAME.match(page, start + 1 + closing)
        name, rest = named[0].lower(), _ATTRIBUTES.match(page, named.end())
        at = rest.end()
        if closing:
            stack.close({name}, {"table", "template"} - {name}, within_hidden=False)
            if name == "p" and stack.last.tag not in HIDDEN:
                stack.last.children.append(Node("p"))
            continue
        if stack.last.tag == "head" and name not in IN_HEAD:
            stack.pop()
        if name in BLOCKS:
            stack.close({"p"}, {"table", "td", "th", "li", "dd", "div", "blockquote", "button"})
        if name in CLOSES:
            stack.close(*CLOSES[name], within_hidden=name != "body")
        attributes = _attributes(page, named.end(), at) if name == "ol" or _TELLING.search(page, named.end(), at) else {}
        node = Node(name, attributes)
        hidden = name in HIDDEN or "hidden" in attributes or bool(_UNSEEN.search(attributes.get("style", "")))
        if not hidden:
            stack.last.children.append(node)
        if rest["tail"].endswith("/") and (name == "svg" or stack.has("svg")):
            continue
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            node.children.append(html.unescape(page[at : end.start() if end else len(page)]))
            at = _ATTRIBUTES.match(page, end.end()).end() if end else len(page)
        elif name not in VOID:
            stack.push(node)


def _add_text(stack: OpenElements, text: str) -> None:
    text = html.unescape(text)
    if stack.last.tag == "head" and text.strip(" \t\n\r\f"):
        stack.pop()
    stack.last.children.append(text)


class Renderer:
    """Collects the lines of one block of text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._inline: list[str] = []
        self._gap = False

    def text(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def end_line(self) -> None:
        line = _BLANKS.sub(" ", "".join(self._inline)).strip(" ")
        self._inline = []
        if line:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self._gap and self.lines:
            self.lines.append("")
        self._gap = False
        self.lines += lines

    def render(self, node: Node, keep: bool = False, depth: int = 0) -> Renderer:
        """Add what ``node`` holds, inside ``depth`` lists and tables; ``keep`` keeps its line breaks."""
        # Elements being rendered: their other children, and whether they are blocks (None: inline) set apart.
        inside: list[tuple[Iterator[Node | str], bool | None]] = [(iter(node.children), None)]
        while inside:
            children, apart = inside[-1]
            child = next(children, None)
            if child is None:
                inside.pop()
                if apart is not None:
                    self.end_line()
                    self._gap |= apart
            elif isinstance(child, str):
                self._text(child, keep)
            elif child.tag == "br":
                self.end_line()
            elif child.tag not in BLOCKS:
                inside.append((iter(child.children), None))
            else:
                apart = child.tag in PARAGRAPHS
                self.end_line()
                self._gap |= apart
                if child.tag in LISTS and depth < NESTED_LAYOUTS:
                    self._list(child, depth + 1)
                elif child.tag == "table" and depth < NESTED_LAYOUTS:
                    self._table(child, depth + 1)
                elif child.tag == "pre" and not keep:
                    self._preformatted(child, depth)
                else:
                    inside.append((iter(child.children), apart))
                self._gap |= apart
        return self

    def _text(self, text: str, keep: bool) -> None:
        first, *rest = text.split("\n") if keep else [text]
        self._inline.append(first)
        for line in rest:
            self.put(["".join(self._inline).rstrip()])
            self._inline = [line]

    def _preformatted(self, node: Node, depth: int) -> None:
        lines = Renderer().render(node, True, depth)
        lines.put(["".join(lines._inline).rstrip()])
        lines._inline = []
        if any(lines.text()):
            self.put(lines.lines)

    def _list(self, node: Node, depth: int) -> None:
        number = node.start
        for item in node.children:
            if isinstance(item, Node) and item.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                lines = Renderer().render(item, depth=depth).text()
                number += 1
                if lines:
                    self.put([mark + lines[0], *[(" " * len(mark) + x) if x else x for x in lines[1:]]])
            else:
                self.render(_wrap(item), depth=depth)
                self.end_line()

    def _table(self, table: Node, depth: int) -> None:
        """Write rows with their cells under one another; a cell of several rows stands in its first."""
        rows = [[(column, Renderer().render(_wrap(cell), depth=depth).text()) for column, cell in row] for row in _grid(table)]
        widths: dict[int, int] = defaultdict(int)
        for row in rows:
            for (column, lines), (following, _) in zip(row, row[1:]):
                widths[column] = max(widths[column], max(map(len, lines), default=0) if following == column + 1 else 0)
        starts, start = {}, 0
        for column in sorted({column for row in rows for column, _ in row}):
            starts[column] = start
            start += widths[column] + 2
        for row in rows:
            k = 0
            while row := [(column, lines) for column, lines in row if len(lines) > k]:
                line = ""
                for column, lines in row:
                    gap = "  " if line else ""
                    line = (line + gap).ljust(starts[column] if starts[column] <= ALIGNED_WIDTH else 0) + lines[k]
                if line.strip():
                    self.put([line.rstrip()])
                k += 1


def _grid(table: Node) -> list[list[tuple[int, Node | str]]]:
    """Rows of (column, cell), with room left for cells that reach over several columns or rows."""
    rows: list[list[tuple[int, Node | str]]] = []

    def collect(group: Node) -> None:
        # First column of each cell from rows above: the column after it, and how many more rows it reaches.
        above: dict[int, tuple[int, int]] = {}
        for child in group.children:
            if isinstance(child, Node) and child.tag == "tr":
                row, column, reaching = [], 0, {c: (end, left - 1) for c, (end, left) in above.items() if left > 1}
                for cell in child.children:
                    if isinstance(cell, str) and not cell.strip():
                        continue
                    while column in above:
                        column = above[column][0]
                    row.append((column, cell))
                    columns, deep = (cell.columns, cell.rows) if isinstance(cell, Node) else (1, 1)
                    if deep != 1:
                        reaching[column] = (column + columns, deep - 1 if deep else len(group.children))
                    column += columns
                rows.append(row)
                above = reaching
            elif isinstance(child, Node) and child.tag in ("thead", "tbody", "tfoot"):
                collect(child)
            elif isinstance(child, Node) or child.strip():
                rows.append([(0, child)])

    collect(table)
    return rows


def _wrap(item: Node | str) -> Node:
    node = Node("span")
    node.children = item.children if isinstance(item, Node) and item.tag in ("td", "th") else [item]
    return node


def visible_text(page: str | None) -> str:
    """All visible text of a page; empty for a null page."""
    return "\n".join(Renderer().render(parse(page or "")).text())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([visible_text(page) for page in part.column(1).to_pylist()], pa.string())], ["page_id", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and visible ``text`` of each row of ``pages`` (page_id, html).

    Null and empty pages have an empty text; repeated rows are all returned.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInArrow(_texts, "page_id long, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of all pages of a data folder."""
    return extract_text(read_table(spark, data_dir, "pages"))
