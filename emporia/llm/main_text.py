"""Main text of web pages, found by agreement among the pages of a host.

One page alone can mislead: a long comment or a list of links may outweigh a
short article. Pages of a host share their layout, though. Every page finds the
container with most of its running text and proposes the whole article around
it, as a path of tags and classes without numbers; the host's pages vote; and
all pages are read again with the path that won.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.common import pin, read, small_side

# Elements whose content is no text of the page.
INERT_TAGS = frozenset("script style noscript template iframe svg button select textarea object canvas audio video".split())
# Elements around the article, or within it but no part of it.
DROPPED_TAGS = frozenset("nav header footer aside form dialog menu head".split())
# The same for elements with one of these words in their class, id or role: texts of their own, which may be long,
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion cookie cookies consent notice "
    "notices alert popup modal newsletter subscribe subscription related recommended comment comments reply replies "
    "respondform discussion disqus".split()
)
# and parts of the layout.
DROPPED_WORDS = APART_WORDS | frozenset(
    "banner sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination footer header masthead signup login "
    "search share sharing social widget complementary contentinfo".split()
)
# Of the words for texts apart, those that parts of an article are called by, too: there, more than the name decides.
EITHER_WORDS = frozenset("discussion notice notices alert related".split())
# A paragraph of so many characters is more than a notice or a list of titles.
LONG_PARAGRAPH = 200
# Reader comments come as entries of a list, as articles, or with a form to reply.
ENTRY_TAGS = frozenset("article li form textarea".split())
# Paths name so many levels; deeper elements share the path of the last one.
DEEPEST = 200
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption "
    "table caption thead tbody tfoot tr td th address details summary hr center fieldset".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag on the left ends an open element of the kinds on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
RAW_TAGS = frozenset({"script", "style", "textarea", "title", "noscript", "iframe"})

# As in browsers, a quote opens a value only right after the equals sign; elsewhere it is a character like others.
VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+{VALUE}|=)*+)(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+=\s*+({VALUE}))?")
WORDS = re.compile(r"[a-z]+")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    path: str
    parent: Element | None
    # the innermost article or main around it
    article: Element | None = None
    # the innermost container, which may be the element itself
    container: Element | None = None
    # how surely it is no part of the article by its tag and names, from 0 to 3, and what speaks against that
    doubt: int = 0
    holds: int = 0
    # its name in the article may mean a part of it as well
    either: bool = False
    # longest block of running text within, and whether entries of readers are there
    longest: int = 0
    entries: bool = False
    dropped: bool = False
    inside: bool = False
    # length of the text outside links, without that of elements in doubt 3
    running: int = 0
    # running blocks within
    blocks: int = 0

    def around(self) -> Iterator[Element]:
        """The element and all that enclose it, from the inside out."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent


# Pieces of text without a block's border between them: each with its element and whether it is in a link.
Run = list[tuple[str, Element, bool]]


def _names(attributes: str) -> dict[str, str]:
    """Class, id and role of a start tag; of repeated ones the first counts."""
    names: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2]
        if value and name in ("class", "id", "role"):
            names.setdefault(name, (value[1:-1] if value[0] in "\"'" else value).lower())
    return names


def doubt(tag: str, names: dict[str, str], article: Element | None) -> int:
    """How surely an element is no part of the article: 3 for a tag or text apart, 2 for a whole name, 1 for less.

    Within an article only whole class names and roles count: ids there are
    mostly anchors made from headings.
    """
    if tag in DROPPED_TAGS and tag != "form":
        return 3
    least = int(tag == "form")
    # an article within another one is mostly a comment
    if not names or tag in ("html", "body", "main") or (tag == "article" and (not article or article.tag != "article")):
        return least
    if article or tag in HEADINGS:
        names = {kind: name for kind, name in names.items() if kind != "id"}
    found = " ".join(names.values())
    whole = DROPPED_WORDS.intersection(found.split())
    if whole:
        return 2 if APART_WORDS.isdisjoint(whole) else 3
    return least if article or DROPPED_WORDS.isdisjoint(WORDS.findall(found)) else 1


def only_either(tag: str, names: dict[str, str]) -> bool:
    """Whether nothing but a name that parts of an article have, too, speaks against an element in an article."""
    found = f"{names.get('class', '')} {names.get('role', '')}".split()
    return tag not in DROPPED_TAGS and tag != "article" and DROPPED_WORDS.intersection(found) <= EITHER_WORDS


def drop(elements: list[Element], runs: list[Run]) -> None:
    """Mark what is dropped: elements in doubt, unless the article is in them.

    The longest article and the longest main keep all that is around them, and
    any other keeps what is in doubt 1. Where there is none, an element that
    holds most of the running text stays, if it is not in doubt 3. A part of an
    article that is called a discussion or a notice stays if it has a long
    paragraph and no entries of readers.
    """
    for run in runs:
        length = 0
        for text, element, linked in run:
            running = 0 if linked else len(text.strip())
            element.running += running
            length += running
        run[0][1].longest = max(run[0][1].longest, length)
    for element in reversed(elements[1:]):
        outer = element.parent
        if element.either and element.longest >= LONG_PARAGRAPH and not element.entries:
            element.doubt = 0
        if element.doubt < 3:
            outer.running += element.running
        outer.longest = max(outer.longest, element.longest)
        outer.entries = outer.entries or element.entries or element.tag in ENTRY_TAGS or (element.doubt == 3 and not element.either)
    apart: set[Element] = set()
    for element in elements[1:]:
        if element.doubt == 3 or element.parent in apart:
            apart.add(element)
    for tag in ("article", "main"):
        found = [e for e in elements if e.tag == tag and e.running and not (e.article and e.article.tag == "article")]
        longest = max(found, key=lambda e: (e not in apart, e.running), default=None)
        for one in found:
            one.parent.holds = max(one.parent.holds, 3 if one is longest else 1)
    for element in reversed(elements[1:]):
        element.parent.holds = max(element.parent.holds, element.holds)
    for element in elements[1:]:
        element.dropped = element.dropped or element.parent.dropped
        if element.doubt > element.holds and not element.dropped:
            whole = element.article or elements[0]
            most = not whole.holds and 2 * element.running > whole.running
            element.dropped = element.doubt == 3 or not most


def parse(html: str) -> tuple[list[Element], list[Run]]:
    """All elements of a page, outer ones first, and its text in runs.

    Takes time in proportion to the page, however deep and broken its nesting.
    """
    root = Element("", "", None)
    elements, stack = [root], [root]
    # places in the stack of the open elements of each tag, and under "" of all blocks
    places: dict[str, list[int]] = defaultdict(list)
    paths: dict[str, str] = {}
    runs: list[Run] = []
    run: Run = []
    in_link = 0

    def flush() -> None:
        nonlocal run
        if run:
            runs.append(run)
            run = []

    def innermost(tags: Iterable[str]) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=0)

    def close(depth: int) -> None:
        nonlocal in_link
        while len(stack) > depth:
            tag = stack.pop().tag
            places[tag].pop()
            if tag in BLOCK_TAGS:
                places[""].pop()
            if tag in BLOCK_TAGS or tag in DROPPED_TAGS:
                flush()
            in_link -= tag == "a"

    def add(piece: str) -> None:
        if piece and not stack[-1].dropped:
            run.append((piece, stack[-1], in_link > 0))

    at = 0
    while m := MARKUP.search(html, at):
        closing, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        add(html[at : m.start()])
        at = m.end()
        if not tag:
            continue
        if closing:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in BLOCK_TAGS:
            flush()
            # a new block ends an open paragraph, with whatever was left open in it
            if places[""] and stack[places[""][-1]].tag == "p":
                close(places[""][-1])
        elif tag == "br":
            add(" ")
        if tag in EMPTY_TAGS:
            continue
        if tag in ENDS:
            depth = innermost(("ul", "ol", "dl", "table", tag))
            if depth and stack[depth].tag in ENDS[tag]:
                close(depth)
        top, names = stack[-1], _names(attributes) if "=" in attributes else {}
        if tag in INERT_TAGS or tag in DROPPED_TAGS:
            flush()
        path = top.path
        if tag in BLOCK_TAGS and len(places[""]) < DEEPEST:
            kinds = sorted({re.sub(r"\d+", "", c) for c in names.get("class", "").split()} - {""})
            path = f"{top.path}/{'.'.join([tag, *kinds])}"
            path = paths.setdefault(path, path)
        in_link += tag == "a"
        article = top if top.tag in ("article", "main") else top.article
        inert = top.dropped or tag in INERT_TAGS
        element = Element(tag, path, top, article, doubt=doubt(tag, names, article), dropped=inert)
        element.container = element if is_container(element) else top.container
        element.either = article is not None and element.doubt == 3 and only_either(tag, names)
        places[tag].append(len(stack))
        if tag in BLOCK_TAGS:
            places[""].append(len(stack))
        stack.append(element)
        elements.append(element)
        if tag in RAW_TAGS:
            # what looks like markup in there is none
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
    add(html[at:])
    flush()
    drop(elements, runs)
    return elements, runs


def text_blocks(runs: list[Run]) -> Iterator[tuple[str, Element, int]]:
    """Text of each block that is not dropped, an element it is in, and its length outside links less that within."""
    for run in runs:
        for dropped, pieces in groupby(run, lambda piece: piece[1].dropped):
            if dropped:
                continue
            kept = list(pieces)
            block = " ".join(unescape("".join([text for text, _, _ in kept])).split())
            if block:
                yield block, kept[0][1], len(block) - 2 * sum(len(text) for text, _, linked in kept if linked)


def is_container(element: Element) -> bool:
    return element.tag in BLOCK_TAGS and element.tag not in ("p", "li")


def article_path(elements: list[Element], runs: list[Run]) -> str | None:
    """Path of the whole article around the container with most running text.

    A block scores its value for its container, and half of that for the
    container around it. The article is the outermost ``article`` around the
    best container, or else ``main``. On a page without either it is the
    smallest container of all running text.
    """
    scores: dict[str, float] = defaultdict(float)
    first: dict[str, Element] = {}
    for _, element, value in text_blocks(runs):
        container = element.container
        for share in (1.0, 0.5):
            if container:
                scores[container.path] += share * value
                first.setdefault(container.path, container)
                container = container.parent.container
        element.blocks += value > 0
    # of equals the outer one, then the first by name
    found = [(-score, path.count("/"), path) for path, score in scores.items() if score > 0]
    if not found:
        # running text outside all containers: the page is a bare piece of an article
        return "" if any(e.blocks for e in elements) else None
    around = list(first[min(found)[2]].around())
    for tag in ("article", "main"):
        if named := [e for e in around if e.tag == tag]:
            return named[-1].path
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
    return next(e.path for e in reversed(elements) if e.blocks == elements[0].blocks and (is_container(e) or not e.parent))


def extract_text(html: str, path: str | None) -> str:
    """The page's text under the host's ``path``, or under its own article's where that has none."""
    elements, runs = parse(html)

    def under(wanted: str) -> str:
        for element in elements:
            element.inside = element.path == wanted or (element.parent is not None and element.parent.inside)
        return "\n".join([block for block, element, _ in text_blocks(runs) if element.inside])

    text = under(path) if path is not None else ""
    if not text:
        own = article_path(elements, runs)
        text = under(own) if own is not None else ""
    return text


def _propose(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([article_path(*parse(html)) for html in batch], dtype=object)


def _extract(pages: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for html, path in pages:
        yield pd.Series([extract_text(h, p) for h, p in zip(html, path)], dtype=object)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of each host propose: ``host`` and ``path``."""
    propose = F.pandas_udf(_propose, "string")
    votes = (
        pages.select(host_of(F.col("url")).alias("host"), propose(F.coalesce("html", F.lit(""))).alias("path"))
        .where("path is not null")
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    order = Window.partitionBy("host").orderBy(F.desc("votes"), F.length("path"), "path")
    return votes.withColumn("place", F.row_number().over(order)).where("place = 1").select("host", "path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Blocks are separated by one line feed. A page without an article, or
    without html, has an empty text. Pages without a host vote together. Equal
    rows give equal rows; other columns are left out, whatever their names.
    """
    winners = small_side(pin(host_paths(pages))).withColumnRenamed("host", "__host")
    found = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    found = found.join(winners, host_of(F.col("url")) == F.col("__host"), "left")
    return found.select("page_id", "url", F.pandas_udf(_extract, "string")("html", "path").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read(spark, tables_dir, "pages")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
