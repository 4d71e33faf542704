"""Main text of web pages by wrapper induction over the pages of a host.

Every page is reduced to its layout: the tree of its block elements, repeated siblings
merged. The most common layout of a host is its reference, and all others are aligned to it
by simple tree matching. What the host's pages say in the same words is template; copies of
one page count once, or an article found at many addresses would be template. Among the
slots that vary, the part of the tree that holds most of the text is the content; it is read
from every page through the same alignment. Articles may share headings such as
"Conclusion": a heading stays where the text that it introduces stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.texts import stored

TEMPLATE_SHARE = 0.5  # of a host's pages that a text must stand on to be template
TEMPLATE_PAGES = 5  # so many of them at least
CONTENT_SHARE = 0.75  # of a node's text that one child must hold to be the content in its place

# Each of these either matches or is tried once a page, so that pages of unclosed tags take no longer than others.
_SKIPPED = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|select|textarea|head)\b[^>]*(?:>.*?(?:</\1\s*>|$)|$)|<[!?][^>]*(?:>|$)",
    re.S | re.I)
_TAG_START = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)")
_REST_OF_TAG = re.compile(r"((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>")
_REST_WITHOUT_QUOTES = re.compile(r"([^>]*+)>")
_HEADING = re.compile(r"h[1-6](?:\.|$)")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data dfn del em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr input link meta param source track".split())
_ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|legal|menu|nav\w*|newsletter"
    r"|notices?|popup|promo\w*|related(?![_-]work)|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_CLOSED_BY = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}


class Node:
    """A block element of a layout. Children are told apart by tag and names, so repeats merge."""

    __slots__ = ("key", "parent", "children", "aside", "place", "in_article")

    def __init__(self, key: str, parent: Node | None) -> None:
        self.key, self.parent, self.children, self.place = key, parent, {}, 0
        tag, _, names = key.partition(".")
        inside_article = parent is not None and parent.in_article
        self.in_article = inside_article or tag in ("article", "main")
        self.aside = bool(parent and parent.aside or (tag in _ASIDE_TAGS and not (tag == "header" and inside_article))
                          or _ASIDE_NAMES.search(names))

    def child(self, key: str) -> Node:
        if key not in self.children:
            self.children[key] = Node(key, self)
        return self.children[key]


def tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and end of each tag, its slash, name and attributes.

    Quotes may hide the end of a tag. From the first quote on that is never closed, they do
    not. A tag cut off by the end of the page reaches up to there.
    """
    at, rest_of_tag = 0, _REST_OF_TAG
    while start := _TAG_START.search(page, at):
        rest = rest_of_tag.match(page, start.end())
        if not rest:
            rest_of_tag = _REST_WITHOUT_QUOTES
            rest = rest_of_tag.match(page, start.end())
        at = rest.end() if rest else len(page)
        yield start.start(), at, start[1], start[2].lower(), rest[1] if rest else ""


def read_page(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The layout of a page and its blocks of text with the element that each stands in."""
    page = _SKIPPED.sub(" ", page)
    root = Node("", None)
    stack, blocks, run, at = [("", root)], [], [], 0
    open_tags = Counter()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append((stack[-1][1], text))

    def close_element() -> str:
        name, _ = stack.pop()
        open_tags[name] -= 1
        return name

    for start, end, closing, name, rest in tags(page):
        run.append(page[at:start])
        at = end
        if name in _INLINE:
            continue
        if name in _VOID:
            run.append(" ")
            continue
        close_block()
        if closing:
            while open_tags[name] and close_element() != name:
                pass
            continue
        if stack[-1][0] == "p" or stack[-1][0] in _CLOSED_BY.get(name, ()):
            close_element()
        names = " ".join(re.sub(r"\d+", "", "".join(n)) for n in _NAMES.findall(rest))
        stack.append((name, stack[-1][1].child(f"{name}.{names}" if names else name)))
        open_tags[name] += 1
    run.append(page[at:])
    close_block()
    return root, blocks


def nodes(root: Node) -> list[Node]:
    """All nodes of a layout, parents first; sets their places."""
    found = [root]
    for node in found:
        found.extend(node.children.values())
    for i, node in enumerate(found):
        node.place = i
    return found


def layout_text(root: Node) -> str:
    """A layout as text: each node's parent and key."""
    return "\n".join(f"{n.parent.place if n.parent else 0} {n.key}" for n in nodes(root))


def layout_of(text: str) -> list[Node]:
    found: list[Node] = []
    for line in text.split("\n"):
        parent, _, key = line.partition(" ")
        found.append(found[int(parent)].child(key) if found else Node(key, None))
    return nodes(found[0])


def in_order(pairs: list[tuple[int, int]], sizes: list[int]) -> list[int]:
    """Which of ``pairs`` (sorted by their first number) to take for the largest sum of sizes with both numbers rising."""
    best, before = [], []
    for i, (_, right) in enumerate(pairs):
        earlier = max((j for j in range(i) if pairs[j][1] < right), key=best.__getitem__, default=-1)
        best.append(sizes[i] + (best[earlier] if earlier >= 0 else 0))
        before.append(earlier)
    taken, at = [], max(range(len(best)), key=best.__getitem__, default=-1)
    while at >= 0:
        taken.append(at)
        at = before[at]
    return taken


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the largest set of node pairs that keeps keys, parents and order.

    Siblings have different keys, so each node has one possible partner at most. The pairs are
    found from the roots down and weighed from the leaves up, without recursion.
    """
    possible, inner = [(a, b)] if a.key == b.key else [], []
    for x, y in possible:
        places = {key: i for i, key in enumerate(y.children)}
        shared = [(i, places[key]) for i, key in enumerate(x.children) if key in places]
        inner.append((len(possible), shared))
        possible.extend((child, y.children[key]) for key, child in x.children.items() if key in places)
    sizes, taken = [1] * len(possible), [[] for _ in possible]
    for i in range(len(possible) - 1, -1, -1):
        first, shared = inner[i]
        taken[i] = [first + k for k in in_order(shared, sizes[first:first + len(shared)])]
        sizes[i] += sum(sizes[k] for k in taken[i])
    matched = [0] if possible else []
    for i in matched:
        matched.extend(taken[i])
    return [possible[i] for i in matched]


@lru_cache(maxsize=1_000)
def alignment(layout: str, reference: str) -> dict[int, int]:
    """Places in ``reference`` of the nodes of ``layout`` that match."""
    return {a.place: b.place for a, b in match_trees(layout_of(layout)[0], layout_of(reference)[0])}


def content_place(layout: list[Node], chars: list[int]) -> int:
    """The node that holds the content, given how much varying text stands in each node."""
    weight = [0 if n.aside else c for n, c in zip(layout, chars)]
    for node in reversed(layout[1:]):
        weight[node.parent.place] += weight[node.place]
    node = layout[0]
    while node.key.partition(".")[0] not in ("article", "main"):
        inner = [c for c in node.children.values() if c.children and weight[c.place] >= CONTENT_SHARE * weight[node.place] > 0]
        named = [c for c in node.children.values() if c.key.partition(".")[0] in ("article", "main") and not c.aside and weight[c.place]]
        if not (named or inner):
            break
        node = max(named or inner, key=lambda c: weight[c.place])
    return node.place


def text_key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def main_text(page: str | None, reference: str | None, content: int | None, template: set[int]) -> str:
    """The page's blocks inside the content node that are not template, one a line.

    A heading that is template stays if the block after it stays.
    """
    root, blocks = read_page(page or "")
    layout = nodes(root)
    places = [i for i, r in alignment(layout_text(root), reference).items() if r == content] if reference else []
    if not places:  # a page unlike all others of its host is read on its own
        chars = [0] * len(layout)
        for node, text in blocks:
            chars[node.place] += len(text)
        places = [content_place(layout, chars)]
    inside = [False] * len(layout)
    for node in layout:
        inside[node.place] = node.place == places[0] or node.parent is not None and inside[node.parent.place]
    kept, introduces = [], False
    for node, text in reversed(blocks):
        if inside[node.place]:
            introduces = not node.aside and (text_key(text) not in template or introduces and bool(_HEADING.match(node.key)))
            if introduces:
                kept.append(text)
    return "\n".join(reversed(kept))


def _host(url: str) -> str:
    return f"coalesce(lower(regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)), '')"


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host`` of ``pages`` (host, html): reference layout, content node, template texts."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, layouts, sizes, keys, bodies = batch.column("host"), [], [], [], []
            for page in batch.column("html").to_pylist():
                root, blocks = read_page(page)
                chars = [0] * len(nodes(root))
                for node, text in blocks:
                    chars[node.place] += len(text)
                layouts.append(layout_text(root))
                sizes.append(chars)
                keys.append(sorted({text_key(t) for _, t in blocks}))
                bodies.append(text_key(" ".join(map(str, sorted({text_key(t) for node, t in blocks if not node.aside})))))
            yield pa.RecordBatch.from_arrays([hosts, pa.array(layouts, pa.string()), pa.array(sizes, pa.list_(pa.int64())),
                                              pa.array(keys, pa.list_(pa.int64())), pa.array(bodies, pa.int64())],
                                             ["host", "layout", "sizes", "keys", "body"])

    parsed = stored(pages.where("html is not null").mapInArrow(
        parse, "host string, layout string, sizes array<long>, keys array<long>, body long"), "page-layouts")
    layouts = parsed.groupBy("host", "layout").count()
    references = layouts.groupBy("host").agg(F.max_by("layout", F.struct("count", "layout")).alias("reference"))
    # Pages with the same texts outside of asides are copies.
    pages_of_host = parsed.groupBy("host").agg(F.count_distinct("body").alias("pages"))
    texts = (parsed.select("host", "body", F.explode("keys").alias("key")).groupBy("host", "key")
             .agg(F.count_distinct("body").alias("seen")).where(F.col("seen") >= TEMPLATE_PAGES))
    template = (texts.join(pages_of_host, "host").where(F.col("seen") >= TEMPLATE_SHARE * F.col("pages"))
                .groupBy("host").agg(F.collect_set("key").alias("template")))
    # Layouts can be long, so sums by place carry their hashes only.
    key = F.xxhash64("layout").alias("layout_key")
    sums = (parsed.select("host", key, "sizes").select("host", "layout_key", F.posexplode("sizes").alias("place", "chars"))
            .groupBy("host", "layout_key", "place").agg(F.sum("chars").alias("chars"))
            .groupBy("host", "layout_key").agg(F.collect_list(F.struct("place", "chars")).alias("slots")))
    slots = layouts.select("host", "layout", key).join(sums, ["host", "layout_key"]).join(references, "host")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                partner = alignment(row["layout"], row["reference"])
                found += [(row["host"], partner[s["place"]], s["chars"]) for s in row["slots"] if s["place"] in partner]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(zip(*found), (pa.string(), pa.int32(), pa.int64()))], ["host", "place", "chars"])

    aligned = (slots.select("host", "layout", "reference", "slots").mapInArrow(align, "host string, place int, chars long")
               .groupBy("host", "place").agg(F.sum("chars").alias("chars"))
               .groupBy("host").agg(F.collect_list(F.struct("place", "chars")).alias("slots"))
               .join(references, "host").select("host", "reference", "slots"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for reference, slot_list in zip(batch.column("reference").to_pylist(), batch.column("slots").to_pylist()):
                layout = layout_of(reference)
                chars = np.zeros(len(layout), np.int64)
                chars[[s["place"] for s in slot_list]] = [s["chars"] for s in slot_list]
                found.append(content_place(layout, chars.tolist()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("reference"), pa.array(found, pa.int32())],
                                             ["host", "reference", "content"])

    return aligned.mapInArrow(choose, "host string, reference string, content int").join(template, "host", "left")


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Main text of every page: ``id_column``, ``url_column``, ``text`` and ``n_chars``.

    Character references are decoded, white space in a block becomes one space and blocks are
    joined by line breaks. A null page and a page without content have an empty text. Pages
    without a readable URL count as one host.
    """
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                          F.expr(_host(f"`{url_column}`")).alias("host"))
    wrappers = stored(induce_wrappers(source.select("host", "html")), "page-wrappers")
    id_type = source.schema["id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [batch.column(c).to_pylist() for c in ("html", "reference", "content", "template")]
            texts = [main_text(page, ref, place, set(keys or ())) for page, ref, place, keys in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])

    return (source.join(wrappers, "host", "left").select("id", "url", "html", "reference", "content", "template")
            .mapInArrow(extract, f"id {id_type}, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_column, "url": url_column}))
