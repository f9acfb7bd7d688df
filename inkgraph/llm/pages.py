"""Main text of web pages, with a style tree for each site.

The pages of a host are merged into one tree of presentation styles: a node is
the path of containers that leads to a part of the page. Two entropies say how
much a node matters. If its pages arrange their content differently, or hold
different content there, it is part of what the site tells; if all pages look
and read the same there, it is furniture (Yi, Liu and Li, 2003). Branches of low
importance are removed from every page.

Navigation, scripts and the like never count. Other markup is a hint: text in an
``article`` or ``main`` element needs less importance, text beside it more, and a
telling class such as ``sidebar`` rules its container out unless that holds the
page's article or most of its text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkgraph.runtime import saved

#: Nodes on fewer pages of a site are always kept; others need this importance.
LEAST_PAGES, LEAST_IMPORTANCE = 3, 0.25
#: With fewer pages the evidence is weak: importance counts for more, and nodes with most of a page's text stay.
MANY_PAGES = 10
#: What a node needs besides: in an article, beside one that holds most of the text, in a container with a doubtful class.
IN_ARTICLE, BESIDE_ARTICLE, DOUBTFUL = -0.1, 0.25, 0.25
#: Characters from which a container with a telling class can be the main text though an article stands elsewhere.
STORY_CHARS = 250
#: Weight of how content is arranged, against what it says.
ARRANGEMENT = 0.1

#: Elements whose content is never shown as text.
RAW = "script style template noscript iframe object svg math textarea select title"
#: Elements that are never part of the main text.
ASIDE = "nav footer aside dialog menu button"
#: Elements that are not, unless they hold the article or most of the text.
WRAPPERS = "form head"
#: Elements that form the style tree.
CONTAINERS = "html body main article section div table tbody thead tr td th ul ol dl header figure details center"
#: Elements that separate blocks of text without being nodes of the tree.
FLOW = "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address figcaption caption summary hr legend fieldset"
#: Words in class, id and role that mark something other than the main text.
MARKS = """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu navbar nav navigation
breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup
comment comments respond replies disqus share sharing social related recommended recommendations login search toolbar pagination pager
contentinfo complementary alert"""

RAW, ASIDE, WRAPPERS, CONTAINERS, FLOW, MARKS = (
    frozenset(x.split()) for x in (RAW, ASIDE, WRAPPERS, CONTAINERS, FLOW, MARKS))
ENDED = frozenset("p h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NESTING = CONTAINERS | ASIDE | WRAPPERS
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW))})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Block(NamedTuple):
    path: str
    number: int  # of the element that holds it
    article: bool  # whether in an article or main element
    marks: tuple[int, ...]  # containers around it whose class speaks against them
    text: str


@dataclass(slots=True)
class Marked:
    """A container whose class, id or role speaks against it."""

    chars: int = 0
    holds_article: bool = False


def _style(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The element's style, numbers aside, whether its names speak against it, and whether it is hidden."""
    if not attributes or attributes.isspace():
        return tag, False, False
    style, marked, hidden = tag, False, False
    for name, value in NAMED.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role"):
            style += f" {name}={re.sub('[0-9]+', '0', value)}"
            marked = marked or not MARKS.isdisjoint(re.split(r"[\s_-]+", value))
        else:
            hidden = hidden or (name == "hidden") or (name == "aria-hidden" and value == "true") or bool(HIDDEN.search(value))
    return style, marked, hidden


def text_blocks(page: str | None) -> tuple[list[Block], list[Marked], int]:
    """Blocks of text that are shown and not navigation or the like, the marked containers, and the number of articles."""
    stack = [("", "", False, False, 0, ())]  # tag, path, ruled out, in an article or main element, number, marks
    parts: list[str] = []
    blocks: list[Block] = []
    marked: list[Marked] = []
    at = numbers = articles = 0
    page = page or ""

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, _, article, number, marks = stack[-1]
            blocks.append(Block(path, number, article, marks, text))
            for m in marks:
                marked[m].chars += len(text)

    for token in TOKEN.finditer(page):
        if token.start() > at and not stack[-1][2]:
            parts.append(page[at:token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag in FLOW or tag in NESTING:
            block()
            if not closing:
                style, mark, hidden = _style(tag, token[4])
                if stack[-1][0] in ENDED or stack[-1][0] == tag and tag in FLOW:
                    stack.pop()  # a paragraph that was ruled out ends where the next block begins
                if (tag in NESTING or mark or hidden) and tag not in VOID:
                    _, path, out, article, _, marks = stack[-1]
                    numbers += 1
                    out = out or hidden and tag not in ("html", "body") or tag in ASIDE or tag == "header" and not article
                    if tag == "main" or tag == "article" and not mark:
                        articles += not out
                        for m in marks:
                            marked[m].holds_article |= not out
                    if (mark or tag in WRAPPERS) and tag not in ("html", "body", "main"):
                        marks += (len(marked),)
                        marked.append(Marked())
                    stack.append((tag, f"{path}/{style}", out, article or tag in ("article", "main"), numbers, marks))
            else:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                if depth:
                    del stack[depth:]
    if at < len(page) and not stack[-1][2]:
        parts.append(page[at:])
    block()
    return blocks, marked, articles


def _node(path: str) -> int:
    return xxhash.xxh3_64_intdigest(path) - 2**63


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of a page's tree: one row for its arrangement, and one for each distinct text.

    ``content`` is the same for pages with the same texts in the same places.
    """
    for batch in batches:
        rows = []
        for site, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            nodes = defaultdict(list)
            blocks = text_blocks(page)[0]
            content = _node("\n".join(f"{b.number} {b.path}\n{b.text}" for b in blocks))
            for b in blocks:
                nodes[b.path].append((b.number, _node(b.text)))
            for path, held in nodes.items():
                first = held[0][0]
                rows.append((site, content, _node(path), True, _node(",".join(str(n - first) for n, _ in held))))
                rows += [(site, content, _node(path), False, text) for text in {t for _, t in held}]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            list(zip(*rows)) or [()] * 5, (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()))],
            ["site", "content", "node", "arranged", "feature"])


def site(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def node_importance(pages: DataFrame) -> DataFrame:
    """``(site, nodes)``: each judged site's nodes that may say too little, with their importance. ``pages`` has ``site`` and ``html``.

    With ``n`` of a node's ``m`` pages sharing a feature, arrangement counts by the entropy of its forms and
    content by ``1 - log n / log m``, averaged over occurrences; both lie between 0 and 1. Copies of a page
    count as one page, so a story that is often repeated does not pass for furniture.
    """
    features = pages.where("site != ''").select("site", "html").mapInArrow(
        _features, "site string, content long, node long, arranged boolean, feature long").distinct()
    shared = features.groupBy("site", "node", "arranged", "feature").agg(F.count("*").alias("n"))
    total = lambda which, value: F.sum(F.when(which, value).otherwise(0.0))
    n = F.col("n").cast("double")
    sums = shared.groupBy("site", "node").agg(
        total(F.col("arranged"), n).alias("pages"), total(F.col("arranged"), n * F.log(n)).alias("forms"),
        total(~F.col("arranged"), n).alias("texts"), total(~F.col("arranged"), n * F.log(n)).alias("repeats")
    ).where(F.col("pages") >= LEAST_PAGES)
    arrangement = 1 - F.col("forms") / (F.col("pages") * F.log("pages"))
    content = 1 - F.col("repeats") / (F.col("texts") * F.log("pages"))
    importance = (ARRANGEMENT * arrangement + (1 - ARRANGEMENT) * content) * F.greatest(MANY_PAGES / F.col("pages"), F.lit(1.0))
    judged = sums.select("site", "node", importance.alias("importance"), (F.col("pages") < MANY_PAGES).alias("few"))
    doubtful = F.when(F.col("importance") < LEAST_IMPORTANCE + BESIDE_ARTICLE + DOUBTFUL, F.struct("node", "importance", "few"))
    return saved(judged.groupBy("site").agg(F.collect_list(doubtful).alias("nodes")), "site_nodes")


def main_text(page: str | None, importance: dict[int, tuple[float, bool]] | None = None) -> str:
    """Text blocks in page order, two newlines apart, of the nodes that matter. Nodes not in ``importance`` do.

    ``importance`` also says whether few pages have the node. Without it markup decides: the article is the
    text if it holds half of it or more. If no node of the page matters, all are kept rather than none.
    """
    blocks, marked, articles = text_blocks(page)
    chars = sum(len(b.text) for b in blocks)
    out = {i for i, m in enumerate(marked) if not m.holds_article and (
        2 * m.chars <= chars or articles and m.chars < STORY_CHARS)}
    shown = [b for b in blocks if out.isdisjoint(b.marks)] or [b for b in blocks if b.article]
    inside = [b for b in shown if b.article]
    told = 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in shown)
    if importance is None:
        chosen = inside if told else shown
    else:
        def furniture(b: Block) -> tuple[bool, bool]:
            hints = (IN_ARTICLE if b.article else BESIDE_ARTICLE if told else 0) + (DOUBTFUL if b.marks else 0)
            value, few = importance.get(_node(b.path), (1.0, False))
            return value < LEAST_IMPORTANCE + hints, few

        judged = [(b, *furniture(b)) for b in shown]
        doubted = sum(len(b.text) for b, low, few in judged if low and few)
        spared = 2 * doubted > sum(len(b.text) for b in shown)
        chosen = [b for b, low, few in judged if not low or few and spared] or shown
    return "\n\n".join(b.text for b in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``, its code points.

    A null page is empty. Pages without a host belong to no site and are judged by markup alone. Repeated
    rows each get a row; other columns are left out.
    """
    rows = pages.select("page_id", "url", "html", site(F.col("url")).alias("site"))

    def extract(htmls: pa.Array, sites: pa.Array, nodes: pa.Array) -> pa.Array:
        known, texts = {}, []
        for i, (page, name) in enumerate(zip(htmls.to_pylist(), sites.to_pylist())):
            if name not in known:
                held = nodes[i].as_py()
                known[name] = None if held is None else {n["node"]: (n["importance"], n["few"]) for n in held}
            texts.append(main_text(page, known[name]))
        return pa.array(texts, pa.string())

    text = F.arrow_udf(extract, "string").asNondeterministic()
    done = rows.join(node_importance(rows), "site", "left").select("page_id", "url", text("html", "site", "nodes").alias("text"))
    return done.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
