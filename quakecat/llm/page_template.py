"""What the pages of a host have in common, learned over all of them, and where their content lies.

Up to eight different pages of a host are merged by simple tree matching into one tree of places. Every page
of the host is then aligned with that tree, and each place is summed up over all pages: how many have it,
whether its text ever changes, and how much running text it holds. Places with one constant text
belong to the template; the innermost container that holds most of the changing text holds the content.
Places are told apart by elements and their order, so a constant paragraph that follows a changing number
of like paragraphs has no place of its own and stays in the text.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.llm.page_tree import INVISIBLE_TAGS, Node, aligned
from quakecat.session import reliable_checkpoint

#: Pages merged into a host's tree of places, and how many different pages a template takes.
MERGED_PAGES, LEAST_PAGES = 8, 4
#: Tables up to this size are sent to every executor; larger ones are joined by shuffling.
BROADCAST_BYTES = 32 << 20
#: Elements that can hold a whole article.
CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())
HEADINGS = frozenset(["h1", "h2", "h3"])


def merge_pages(pages: list[Node]) -> Node:
    """One tree with every place that at least two of the pages have."""
    first, *others = pages
    seen: Counter[int] = Counter()
    for page in others:
        places = {id(b): a for a, b in aligned(first, page)}
        todo = [page]
        while todo:
            node = todo.pop()
            siblings, at = places[id(node)].children, 0
            for child in node.children:
                place = places.get(id(child))
                if place is None:
                    siblings.insert(at, child)
                else:
                    while siblings[at] is not place:
                        at += 1
                    seen[id(place)] += 1
                    todo.append(child)
                at += 1
    todo = [first]
    while todo:
        node = todo.pop()
        node.children = [c for c in node.children if seen[id(c)]]
        todo += node.children
    return first


def written(template: Node) -> str:
    """The places of a template in page order, each with its depth, as JSON."""
    rows, todo = [], [(template, 0)]
    while todo:
        node, depth = todo.pop()
        rows.append([depth, node.tag, node.label])
        todo += [(c, depth + 1) for c in reversed(node.children)]
    return json.dumps(rows, separators=(",", ":"))


def read_template(text: str) -> list[Node]:
    """The places of a written template in page order; the first is the root of the tree."""
    nodes, above = [], []
    for depth, tag, label in json.loads(text):
        node = Node(tag, label)
        del above[depth:]
        if above:
            above[-1].children.append(node)
        above.append(node)
        nodes.append(node)
    return nodes


def places_of(page: Node, template: list[Node]) -> dict[int, int]:
    """The number of the template's place for each node of a page that has one, by the node's id."""
    number = {id(node): n for n, node in enumerate(template)}
    return {id(b): number[id(a)] for a, b in aligned(template[0], page)}


def texts_by_place(page: Node, template: list[Node]) -> Iterator[tuple[int, int | None, int]]:
    """For each visible text: its place, a checksum, and its characters outside of links.

    A text without a place of its own counts for the nearest element around it, without a checksum.
    """
    places = places_of(page, template)
    todo = [(page, 0, False)]
    while todo:
        node, place, linked = todo.pop()
        own = places.get(id(node))
        place = place if own is None else own
        if not node.tag:
            text = " ".join(node.text.split())
            yield place, None if own is None else zlib.crc32(text.encode("utf-8", "replace")), 0 if linked else len(text)
        elif node.tag not in INVISIBLE_TAGS:
            todo += [(c, place, linked or node.tag == "a") for c in node.children]


def content_place(template: list[Node], changing: dict[int, int]) -> int:
    """The innermost container with at least two thirds of the changing characters and its heading."""
    number = {id(node): n for n, node in enumerate(template)}
    total = [changing.get(n, 0) for n in range(len(template))]
    for n in range(len(template) - 1, -1, -1):  # inner places come after outer ones
        total[n] += sum(total[number[id(c)]] for c in template[n].children)
    place = 0
    while True:
        inner = [number[id(c)] for c in template[place].children]
        if any(template[n].tag in HEADINGS and total[n] for n in inner):
            return place
        best = max((n for n in inner if template[n].tag in CONTAINERS), key=total.__getitem__, default=place)
        if best == place or not total[best] or 3 * total[best] < 2 * total[0]:
            return place
        place = best


def beside(table: DataFrame, text: str) -> DataFrame:
    """A stored table for joining to pages: sent to all executors if its texts and rows are small."""
    size = table.agg(F.sum(F.length(text) + 64)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def learn_templates(pages: DataFrame, parse: Callable[[str], Node]) -> DataFrame:
    """One row per host with at least LEAST_PAGES different pages: _host, _template, _content, _constant.

    `pages` has the columns _host and _html. `_content` is the number of the place that holds the content, and
    `_constant` lists the places with the same text on every page, if at least half of the pages have them.
    Copies of a page count once for this. The result depends only on the set of pages, not on their partitions.
    """
    hashed = pages.where("_host != '' and _html != ''").withColumn("_page", F.xxhash64("_html"))
    different = hashed.select("_host", "_page").distinct()
    drawn = different.groupBy("_host", F.pmod("_page", F.lit(MERGED_PAGES)).alias("_part")).agg(F.min("_page").alias("_page"), F.count("*").alias("_pages"))
    drawn = reliable_checkpoint(drawn.drop("_part"))
    sources = hashed.join(beside(drawn, "_host"), ["_host", "_page"]).groupBy("_host", "_page", "_pages").agg(F.first("_html").alias("_html"))

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        few = len(group) < 2 or group["_pages"].sum() < LEAST_PAGES
        trees = [] if few else [parse(html) for html in group.sort_values("_page")["_html"]]
        return pd.DataFrame([(group["_host"].iloc[0], written(merge_pages(trees)))] if trees else [], columns=["_host", "_template"])

    templates = reliable_checkpoint(sources.groupBy("_host").applyInPandas(merged, "_host string, _template string"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(16)(read_template)
        for batch in batches:
            rows = [
                (host, page, *found)
                for host, page, html, template in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for found in texts_by_place(parse(html), known(template))
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["_host", "_page", "place", "text", "chars"])

    texts = hashed.join(beside(templates, "_template"), "_host").select("_host", "_page", "_html", "_template")
    texts = texts.mapInArrow(measured, "_host string, _page long, place int, text long, chars long")
    places = texts.groupBy("_host", "place").agg(
        F.approx_count_distinct(F.when(F.col("text").isNotNull(), F.col("_page"))).alias("pages"),
        (F.min("text") == F.max("text")).alias("same"),
        F.sum("chars").alias("chars"),
    )
    counted = different.groupBy("_host").agg(F.approx_count_distinct("_page").alias("all_pages"))

    @F.udf("_content int, _constant array<int>")
    def decided(template, places, pages):
        constant = [p["place"] for p in places if p["same"] and p["pages"] >= max(LEAST_PAGES, pages / 2)]
        changing = {p["place"]: p["chars"] for p in places if p["place"] not in set(constant)}
        return content_place(read_template(template), changing), sorted(constant)

    # A host has as many rows here as its template has places.
    listed = places.groupBy("_host").agg(F.collect_list(F.struct("place", "same", "pages", "chars")).alias("places"))
    learned = templates.join(listed, "_host").join(counted, "_host").select("_host", "_template", decided("_template", "places", "all_pages").alias("d"))
    return reliable_checkpoint(learned.select("_host", "_template", "d.*"))
