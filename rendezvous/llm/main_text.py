"""Main text of web pages by wrapper induction over the pages of each host.

1. Every page becomes a tree of its block elements. Siblings that repeat, such as paragraphs and list
   items, share a node, so pages of one template have small and similar trees.
2. The commonest tree of a host is its reference. All other pages are aligned with it by simple tree
   matching: the largest set of node pairs that keeps labels, parents and order.
3. A node of the reference whose text is the same under most page titles is template; one whose text
   varies is a slot for content. Titles are counted, not pages, so that copies of one article don't
   look like a template.
4. The main text is what the slots hold, without the parts that HTML itself marks as something else
   (navigation, footers, forms, adverts, comments, ...). If a page has an article or main element, only
   what is in it counts; otherwise blocks made of links are left out as well.

Blocks are joined by an empty line; blanks within a block become one space. Null and empty pages have an
empty text. Pages whose url names no host are treated as one host; repeated pages each get their result.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .worker import WordCache, once, slices, texts

LEAST_TITLES = 5  # a template text stands under at least so many titles of its host
SHARE = 0.8  # ... and under this share of those that have the node
DEEPEST = 64  # elements nested deeper count as part of the one at this depth

# Elements whose content is never shown as text.
_UNSEEN = "script style noscript template textarea iframe object svg math select head title canvas audio video".split()
_BLOCKS = set("""html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre search section summary table caption tbody td tfoot th thead tr ul""".split())
_EMPTY = {"hr"}
# An opening tag ends open elements of these kinds, up to the nearest of the others.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "search"}
# Words in class, id and role that mark something else than an article.
_MARKS = set("""ad ads adv advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion
related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets""".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?>"[^"]*"|'[^']*'|[^'">]|["'])*+)>|<[!?/][^>]*+>?|<[a-zA-Z][^>]*+\Z""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in _UNSEEN if t != "head"}
_WORD = re.compile(r"[a-z]+")


class Node:
    """A block element, or several in a row that have the same label."""

    __slots__ = ("label", "depth", "children", "cursor", "number")

    def __init__(self, label: str, depth: int):
        self.label, self.depth, self.children, self.cursor, self.number = label, depth, [], -1, -1

    def child(self, label: str) -> Node:
        """The child for the next element with this label: the present one, a later one, or a new one."""
        for k in range(max(self.cursor, 0), len(self.children)):
            if self.children[k].label == label:
                break
        else:
            k = self.cursor + 1
            self.children.insert(k, Node(label, self.depth + 1))
        self.cursor = k
        self.children[k].cursor = -1
        return self.children[k]


def _described(tag: str, attributes: str) -> tuple[str, str | None]:
    """Label of an element; and its kind: 'aside' for what is no article, 'main', 'header' or None."""
    words = []
    if "=" in attributes:
        words = [w for m in _ATTRIBUTE.finditer(attributes) for w in _WORD.findall((m[2] or m[3] or m[4] or "").lower())]
    label = ".".join([tag, *words])
    if tag in _ASIDE or (words and tag not in ("html", "body") and not _MARKS.isdisjoint(words)):
        return label, "aside"
    if tag in ("article", "main") or "main" in words and tag != "body":
        return label, "main"
    return label, "header" if tag == "header" or "header" in words and tag == "div" else None


class Page:
    """The tree of a page and its blocks of text: (node, text, kind, made of links)."""

    def __init__(self, html: str):
        self.root, self.blocks, self.title = Node("", 0), [], ""
        described = once("elements", None, lambda: WordCache(lambda key: _described(*key), 50_000, 2))
        # Open elements: tag, node, and whether they lie in something aside or in an article.
        stack = [("", self.root, None)]
        pieces, linked, in_link, at = [], 0, False, 0

        def flush():
            nonlocal pieces, linked
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                self.blocks.append((stack[-1][1], text, stack[-1][2], 2 * linked > sum(map(len, pieces))))
            pieces, linked = [], 0

        while at < len(html):
            found = _TOKEN.search(html, at)
            text = html[at : found.start() if found else len(html)]
            if text:
                pieces.append(text)
                linked += len(text) * in_link
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if tag in _RAW_END and not found[1]:
                end = _RAW_END[tag].search(html, at)
                if tag == "title" and not self.title:
                    self.title = " ".join(unescape(html[at : end.start() if end else len(html)]).split())
                at = end.end() if end else len(html)
            elif tag == "a":
                in_link = not found[1]
            elif tag == "br":
                pieces.append(" ")
            elif tag in _BLOCKS:
                flush()
                in_link = False
                if found[1]:
                    for k in range(len(stack) - 1, 0, -1):
                        if stack[k][0] == tag:
                            del stack[k:]
                            break
                    continue
                if stack[-1][0] == "p":
                    stack.pop()
                ended, within = _ENDS.get(tag, ((), ()))
                for k in range(len(stack) - 1, 0, -1) if ended else ():
                    if stack[k][0] in within:
                        break
                    if stack[k][0] in ended:
                        del stack[k:]
                        break
                if tag in _EMPTY:
                    continue
                label, kind = described[tag, found[3]]
                above, inherited = stack[-1][1], stack[-1][2]
                if inherited == "aside" or inherited == "main" and kind != "aside":
                    kind = inherited
                elif kind == "header":
                    kind = "aside"
                stack.append((tag, above.child(label) if above.depth < DEEPEST else above, kind))
        flush()
        nodes, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            node.number = len(nodes)
            nodes.append(node)
            waiting += reversed(node.children)
        self.shape = "\n".join(f"{n.depth} {n.label}" for n in nodes)

    def slots(self) -> dict[int, str]:
        """The text of each node, its blocks joined."""
        joined: dict[int, list[str]] = {}
        for node, text, _, _ in self.blocks:
            joined.setdefault(node.number, []).append(text)
        return {n: "\n".join(t) for n, t in joined.items()}

    def main_text(self, template: set[int]) -> str:
        """Blocks of the article that aren't in one of the template's nodes."""
        shown = [b for b in self.blocks if b[2] != "aside"]
        inner = [b for b in shown if b[2] == "main"]
        kept = inner or [b for b in shown if not b[3]]
        return "\n\n".join(text for node, text, _, _ in kept if node.number not in template)


def _tree(shape: str) -> list[tuple[str, list[int]]]:
    """Labels and children of the nodes, in the order of their numbers."""
    nodes, way = [], []
    for number, line in enumerate(shape.split("\n")):
        depth, _, label = line.partition(" ")
        del way[int(depth) :]
        if way:
            nodes[way[-1]][1].append(number)
        nodes.append((label, []))
        way.append(number)
    return nodes


def align(shape: str, reference: str) -> dict[int, int]:
    """Simple tree matching: nodes of a page -> nodes of the reference."""
    if shape == reference:
        return {n: n for n in range(shape.count("\n") + 1)}
    ours, theirs, known = _tree(shape), _tree(reference), {}

    def score(a: int, b: int) -> int:
        """Size of the largest matching of two subtrees; 0 if their roots differ."""
        if ours[a][0] != theirs[b][0]:
            return 0
        if (a, b) not in known:
            left, right = ours[a][1], theirs[b][1]
            table = [[0] * (len(right) + 1)]
            for x in left:
                above, row = table[-1], [0]
                for k, y in enumerate(right):
                    row.append(max(above[k + 1], row[k], above[k] + score(x, y)))
                table.append(row)
            known[a, b] = table
        return known[a, b][-1][-1] + 1

    score(0, 0)
    matched, waiting = {}, [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        matched[a] = b
        table, i, j = known[a, b], len(ours[a][1]), len(theirs[b][1])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((ours[a][1][i], theirs[b][1][j]))
    return matched


def _aligned(shape: str, reference: str) -> dict[int, int]:
    known = once("alignments", None, lambda: WordCache(lambda pair: align(*pair), 2_000, 2))
    return known[shape, reference]


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def with_host(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, host); a url without a host has the empty one."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", "html", host.alias("host"))


def induce(pages: DataFrame) -> DataFrame:
    """(host, html) -> wrappers (host, reference, template): the reference tree of each host, and its nodes
    that hold template text, as (node, digest of the text)."""
    spark, folder = pages.sparkSession, work_dir(pages.sparkSession, "wrappers")

    def read(batches):
        for batch in slices(batches, 256):
            found = [Page(t) for t in texts(batch, "html")]
            slots = [[{"node": n, "digest": _digest(t)} for n, t in p.slots().items()] for p in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([p.shape for p in found]), pa.array([_digest(p.title) for p in found], pa.int64()), pa.array(slots, pa.list_(pa.struct([("node", pa.int32()), ("digest", pa.int64())])))],
                ["host", "shape", "title", "slots"],
            )

    def place(batches):
        for batch in slices(batches):
            rows = {"host": [], "node": [], "digest": [], "title": []}
            for host, shape, reference, title, slots in zip(*(batch.column(c).to_pylist() for c in ("host", "shape", "reference", "title", "slots"))):
                nodes = _aligned(shape, reference)
                for slot in slots:
                    if slot["node"] in nodes:
                        for name, value in zip(rows, (host, nodes[slot["node"]], slot["digest"], title)):
                            rows[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(rows["host"], pa.string()), pa.array(rows["node"], pa.int32()), pa.array(rows["digest"], pa.int64()), pa.array(rows["title"], pa.int64())], list(rows))

    schema = "host string, shape string, title long, slots array<struct<node:int,digest:long>>"
    pages.select("host", "html").mapInArrow(read, schema).write.parquet(f"{folder}/pages")
    seen = spark.read.schema(schema).parquet(f"{folder}/pages")
    # Stored, so that Spark knows their size: pages of a host aren't gathered in one task to meet them.
    seen.groupBy("host", "shape").count().groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("reference")).write.parquet(f"{folder}/references")
    references = spark.read.schema("host string, reference string").parquet(f"{folder}/references")
    placed = seen.join(references, "host").select("host", "shape", "reference", "title", "slots").mapInArrow(place, "host string, node int, digest long, title long")
    # Counted in two steps, so that a host with very many pages is summed where its pages lie.
    titled = placed.distinct().groupBy("host", "node", "digest").agg(F.count("*").alias("titles"))
    common = titled.groupBy("host", "node").agg(F.max_by("digest", F.struct("titles", "digest")).alias("digest"), F.max("titles").alias("titles"), F.sum("titles").alias("all"))
    fixed = common.where((F.col("titles") >= LEAST_TITLES) & (F.col("titles") >= SHARE * F.col("all")))
    template = fixed.groupBy("host").agg(F.collect_list(F.struct("node", "digest")).alias("template"))
    references.join(template, "host", "left").write.parquet(f"{folder}/hosts")
    return spark.read.schema("host string, reference string, template array<struct<node:int,digest:long>>").parquet(f"{folder}/hosts")


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) -> (page_id, url, text), with wrappers learned from all of the pages."""
    hosted = with_host(pages)

    def run(batches):
        for batch in slices(batches, 256):
            out = []
            for html, reference, template in zip(texts(batch, "html"), batch.column("reference").to_pylist(), batch.column("template").to_pylist()):
                page, fixed = Page(html), set()
                if template:
                    nodes, held = _aligned(page.shape, reference), {t["node"]: t["digest"] for t in template}
                    fixed = {n for n, t in page.slots().items() if n in nodes and held.get(nodes[n]) == _digest(t)}
                out.append(page.main_text(fixed))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], ["page_id", "url", "text"])

    # The wrappers are a stored table, so Spark knows its size and sends it to the pages only if it is small.
    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(induce(hosted), "host").select("page_id", "url", "html", "reference", "template").mapInArrow(run, f"page_id {kind}, url string, text string")
