"""A forgiving element tree for saved pages, built on the standard ``html.parser``.

Saved pages are loose HTML: unclosed ``p``, ``li``, ``td`` and ``tr`` elements,
markup inside scripts, stray end tags.  ``html.parser`` only emits events, so the
builder below closes elements where a browser would, and the small helpers read
elements by tag, id, class or exact class attribute.  This module runs inside
Spark tasks, one page at a time; it holds no state between pages.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tags that close an open <p> (block-level elements, per the HTML parsing rules).
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav
    ol p pre section table ul li dd dt""".split()
)

# Elements that bound the search for an element to close implicitly.
SCOPE = frozenset("table html body td th caption".split())
LIST_SCOPE = SCOPE | {"ul", "ol"}


class Node:
    """An element.  It does not know its parent: without cycles a tree's memory is free as
    soon as the page is done with."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    # -- text -------------------------------------------------------------
    def text(self) -> str:
        """All descendant text as written, character references decoded."""
        out: list[str] = []
        stack: list = [iter(self.children)]
        while stack:
            child = next(stack[-1], None)
            if child is None:
                stack.pop()
            elif isinstance(child, str):
                out.append(child)
            else:
                stack.append(iter(child.children))
        return "".join(out)

    def clean_text(self) -> str:
        """Descendant text with white-space runs collapsed to one space and trimmed."""
        return " ".join(self.text().split())

    # -- attributes ---------------------------------------------------------
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    # -- navigation ---------------------------------------------------------
    def elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def find_all(self, pred) -> list["Node"]:
        return [n for n in self.descendants() if pred(n)]

    def find(self, pred) -> "Node | None":
        for n in self.descendants():
            if pred(n):
                return n
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.open: list[Node] = [self.root]

    # Close the innermost open `tag` if it is open within the given scope.
    def _close_in_scope(self, tags: set | frozenset, scope: frozenset) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            t = self.open[i].tag
            if t in tags:
                del self.open[i:]
                return
            if t in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_in_scope({"p"}, SCOPE)
        if tag == "li":
            self._close_in_scope({"li"}, LIST_SCOPE)
        elif tag in ("dd", "dt"):
            self._close_in_scope({"dd", "dt"}, LIST_SCOPE)
        elif tag in ("td", "th"):
            self._close_in_scope({"td", "th"}, frozenset({"table", "tr"}))
        elif tag == "tr":
            self._close_in_scope({"tr"}, frozenset({"table"}))
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_in_scope({"tr"}, frozenset({"table"}))
            self._close_in_scope({"thead", "tbody", "tfoot"}, frozenset({"table"}))
        elif tag == "option":
            self._close_in_scope({"option"}, SCOPE)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
        # An end tag with no open element is ignored, as browsers do.

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    """Parse markup into a tree.  Loose markup is repaired; markup that the standard
    parser gives up on raises ``AssertionError`` or ``ValueError``."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# -- predicates ---------------------------------------------------------------

def tag_is(tag: str):
    return lambda n: n.tag == tag


def tag_class(tag: str, cls: str):
    """``tag.cls``: the element's class list contains ``cls``."""
    return lambda n: n.tag == tag and cls in n.classes()


def tag_class_exact(tag: str, cls: str):
    """``tag[class="cls"]``: the whole class attribute equals ``cls``."""
    return lambda n: n.tag == tag and n.attrs.get("class") == cls


def tag_id(tag: str | None, ident: str):
    return lambda n: (tag is None or n.tag == tag) and n.attrs.get("id") == ident


def tag_attr(tag: str, name: str, value: str):
    return lambda n: n.tag == tag and n.attrs.get(name) == value


def child_path(node: Node | None, steps: list[tuple[str, int | None]]) -> Node | None:
    """Follow XPath-style child steps; ``(tag, n)`` is the n-th such child from 1,
    ``(tag, None)`` any such child.  Returns the first match in document order."""
    if node is None:
        return None
    if not steps:
        return node
    tag, index = steps[0]
    kids = [c for c in node.elements() if c.tag == tag]
    if index is not None:
        kids = kids[index - 1 : index] if 0 < index <= len(kids) else []
    for kid in kids:
        found = child_path(kid, steps[1:])
        if found is not None:
            return found
    return None


def parse_steps(path: str) -> list[tuple[str, int | None]]:
    """``div/div[1]/div[2]`` → ``[("div", None), ("div", 1), ("div", 2)]``."""
    steps = []
    for part in path.split("/"):
        if "[" in part:
            tag, idx = part[:-1].split("[")
            steps.append((tag, int(idx)))
        else:
            steps.append((part, None))
    return steps


# -- tables -------------------------------------------------------------------

def _row_cells(tr: Node) -> list[Node]:
    return [c for c in tr.elements() if c.tag in ("td", "th")]


def _hidden(node: Node) -> bool:
    style = (node.attrs.get("style") or "").replace(" ", "").lower()
    return "display:none" in style


def table_rows(table: Node) -> list[tuple[bool, Node]]:
    """Rows of a table (not of nested tables) with a flag for ``thead`` rows."""
    rows: list[tuple[bool, Node]] = []
    for child in table.elements():
        if child.tag == "tr":
            rows.append((False, child))
        elif child.tag in ("thead", "tbody", "tfoot"):
            for tr in child.elements():
                if tr.tag == "tr":
                    rows.append((child.tag == "thead", tr))
    return rows


# A table with a wider cell is refused as a whole: its cells might not fit in memory.
WIDEST_CELL = 1_000_000


class TableTooWide(ValueError):
    """A table has a cell over more than ``WIDEST_CELL`` columns."""


def _span(cell: Node) -> int:
    try:
        span = max(1, int(cell.attrs.get("colspan", "1")))
    except ValueError:
        return 1
    if span > WIDEST_CELL:
        raise TableTooWide(f"a cell spans {span} columns")
    return span


def table_cells(table: Node) -> list[tuple[int, int, str | None, str]]:
    """Body cells as ``(row_pos, col_pos, header, clean_text)``.

    Header rows are the rows in ``thead`` or the leading rows made only of ``th``
    cells; a cell with ``colspan`` repeats across its columns; hidden rows are
    skipped.
    """
    rows = [(in_head, tr) for in_head, tr in table_rows(table) if not _hidden(tr)]
    headers: dict[int, str] = {}
    body_started = False
    out = []
    row_pos = 0
    for in_head, tr in rows:
        cells = _row_cells(tr)
        is_header = in_head or (
            not body_started and cells and all(c.tag == "th" for c in cells)
        )
        expanded: list[str] = []
        for cell in cells:
            expanded.extend([cell.clean_text()] * _span(cell))
        if is_header:
            for col, text in enumerate(expanded):
                headers[col] = text
            continue
        body_started = True
        for col, text in enumerate(expanded):
            out.append((row_pos, col, headers.get(col) if headers else None, text))
        row_pos += 1
    return out
