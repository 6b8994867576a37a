"""HTML pages as small trees, and the alignment of two pages made from the same template."""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a line of their own.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: An open element that the start of another one closes, unless one of the last group lies between them.
CLOSED_BY = {
    "p": BLOCK - {"body", "html"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option", "optgroup"},
    "head": {"body"},
}
KEEPS_OPEN = frozenset("article aside body dl div footer form header main nav ol section select table ul".split())
#: Elements that never hold the text of an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split()
)
#: Elements whose text is never shown.
INVISIBLE_TAGS = frozenset("head iframe noscript object script style svg template".split())
#: Words in an element's class, id or role that mark menus, adverts, notices, side matter or readers' comments.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo promoted "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Deeper levels don't change which of two places fits better.
MATCHED_DEPTH = 60
_HEADERS = frozenset(["header", "masthead"])
_WORD = re.compile(r"[a-z0-9]+")
_DIGITS = re.compile(r"\d+")


class Node:
    """An element, or a text when `tag` is empty."""

    __slots__ = ("tag", "label", "text", "children", "marks", "holds_article")

    def __init__(self, tag: str, label: str = "", text: str = "", marks: frozenset[str] = frozenset()):
        self.tag, self.label, self.text, self.marks = tag, label or tag, text, marks
        self.children: list[Node] = []
        self.holds_article = tag in ("article", "main", "body", "html", "")

    def is_boilerplate(self, in_article: bool) -> bool:
        """Menus, adverts and the like; the header inside an article is its title."""
        if self.holds_article:
            return False
        marks = self.marks - _HEADERS if in_article else self.marks
        return bool(marks) or self.tag in BOILERPLATE_TAGS and not (in_article and self.tag == "header")


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        for depth in range(len(self.open) - 1, 0, -1):
            above = self.open[depth].tag
            if tag in CLOSED_BY.get(above, ()):
                del self.open[depth:]
                break
            if above in KEEPS_OPEN:
                break
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        marks = frozenset(_WORD.findall(named)) & BOILERPLATE_WORDS if named else frozenset()
        # Names such as post-123 differ from page to page but for their digits.
        node = Node(tag, f"{tag} {_DIGITS.sub('', named)}" if named else tag, marks=marks)
        self.open[-1].children.append(node)
        if node.holds_article:
            for above in self.open:
                above.holds_article = True
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in ("article", "main", "body") and tag not in ("body", "html"):
                return  # a stray end tag doesn't end the article

    def handle_data(self, data: str) -> None:
        if data and not data.isspace():
            self.open[-1].children.append(Node("", "#text", data))
        elif data:
            self.open[-1].children.append(Node("br"))


def parse_page(html: str | None) -> Node:
    """The tree of a page; markup that is never closed or badly nested still gives every text a place."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _score(a: Node, b: Node, known: dict[tuple[int, int], int], depth: int = 0) -> int:
    """Nodes in the largest common top-down ordered subtree of two nodes, down to MATCHED_DEPTH levels."""
    if a.label != b.label:
        return 0
    if depth == MATCHED_DEPTH:
        return 1
    key = (id(a), id(b))
    if key not in known:
        row = [0] * (len(b.children) + 1)
        for x in a.children:
            diagonal = 0
            for j, y in enumerate(b.children, 1):
                diagonal, row[j] = row[j], max(row[j], row[j - 1], diagonal + _score(x, y, known, depth + 1))
        known[key] = row[-1] + 1
    return known[key]


def aligned(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes that simple tree matching puts in the same place of two pages, outer ones first."""
    found, todo, known = [], [(a, b)], {}
    while todo:
        a, b = todo.pop()
        found.append((a, b))
        xs, ys = a.children, b.children
        start, most = 0, min(len(xs), len(ys))
        while start < most and xs[start].label == ys[start].label:
            start += 1
        end = 0
        while end < most - start and xs[-1 - end].label == ys[-1 - end].label:
            end += 1
        todo += zip(xs[:start], ys[:start], strict=True)
        todo += zip(xs[len(xs) - end :], ys[len(ys) - end :], strict=True)
        xs, ys = xs[start : len(xs) - end], ys[start : len(ys) - end]
        if not xs or not ys:
            continue
        table = [[0] * (len(ys) + 1)]
        for x in xs:
            row = [0]
            for j, y in enumerate(ys, 1):
                row.append(max(table[-1][j], row[-1], table[-1][j - 1] + _score(x, y, known)))
            table.append(row)
        i, j = len(xs), len(ys)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((xs[i], ys[j]))
    return found
