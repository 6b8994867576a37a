"""Main text of web pages, by learning the template that the pages of a host share.

The template of a host says which element holds the content and which texts are the same on every page
(see page_template). Adverts, readers' comments and the like change from page to page too, so elements
marked as such never count as content. Where a host has too few pages for a template, only such marks
and the page's own `<article>` or `<main>` can tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.llm.page_template import beside, learn_templates, places_of, read_template
from quakecat.llm.page_tree import BLOCK, Node, parse_page
from quakecat.llm.url_rules import url_host


def main_text(page: Node, content: Node | None = None, constant: set[int] = frozenset()) -> str:
    """The blocks of a page's content, one a line, with single spaces between words.

    `content` is the element that holds the content, where a template says so, and `constant` has the ids of the
    template's own texts. A block belongs to the template when all of its texts do, unless the page
    marks it as part of its article.
    """
    lines: list[str] = []
    line: list[str] = []
    varies = False

    def end_line() -> None:
        nonlocal varies
        if varies and (words := " ".join("".join(line).split())):
            lines.append(words)
        line.clear()
        varies = False

    top = content or page
    found = top.tag not in ("html", "body")
    marked = not found and any(n.tag in ("article", "main") for n in _elements(top))
    # Elements and texts in page order; a stack, since markup can be nested to any depth.
    todo: list[tuple[Node | None, bool]] = [(top, False)]
    while todo:
        node, inside = todo.pop()
        if node is None or node.tag in BLOCK:
            end_line()
        if node is None:
            continue
        if not node.tag:
            if inside or not marked:
                line.append(node.text)
                varies = varies or inside or id(node) not in constant
        elif node.tag == "br":
            line.append(" ")
        elif node is top or not node.is_boilerplate(inside or found):
            inside = inside or node.tag in ("article", "main")
            if node.tag in BLOCK:
                todo.append((None, inside))
            todo += [(child, inside) for child in reversed(node.children)]
    end_line()
    return "\n".join(lines)


def _elements(page: Node) -> Iterator[Node]:
    todo = [page]
    while todo:
        node = todo.pop()
        yield node
        todo += [n for n in node.children if n.tag]


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """`pages` without the HTML, and with the main text in the column `text` in place of any of that name.

    A null or empty page has an empty text. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by line breaks. Pages without a host have no template.
    Repeated rows stay repeated.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    source = pages.select(*kept, url_host(url).alias("_host"), F.col(html).cast("string").alias("_html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(16)(read_template)
        for batch in batches:
            texts = []
            for page_html, template, place, same in zip(*(c.to_pylist() for c in batch.columns[len(kept) :]), strict=True):
                page, content, constant = parse_page(page_html), None, set()
                if template is not None:
                    places, same = places_of(page, known(template)), set(same)
                    constant = {node for node, n in places.items() if n in same}
                    content = next((n for n in _elements(page) if places.get(id(n)) == place), None)
                texts.append(main_text(page, content, constant))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], [*kept, text])

    schema = pages.select(*kept).withColumn(text, F.lit("")).schema
    for field in schema.fields:
        field.nullable = True
    learned = beside(learn_templates(source.select("_host", "_html"), parse_page), "_template")
    return source.join(learned, "_host", "left").select(*kept, "_html", "_template", "_content", "_constant").mapInArrow(extracted, schema)
