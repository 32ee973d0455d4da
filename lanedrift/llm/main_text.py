"""Main text of web pages by minimum cut.

A page is cut into blocks of text. Every block is tied to two terminals, content and
boilerplate, as strongly as a classifier speaks for either, and to blocks next to it or
under the same element, more strongly the closer they are in the document tree. The
minimum cut between the terminals labels all blocks at the lowest total cost, so that a
short line inside an article stays with it.

The classifier is a logistic regression over the shape of a block's text and the meaning
of the elements around it (an article, a menu, an advert, readers' comments). Blocks whose
elements are clear teach it, on a bounded sample of pages. It sees each of them twice, with
and without that meaning, so that it can also judge pages whose elements tell nothing.

Defined cases: a null page is empty and has an empty text; unclosed and stray tags are
read as browsers do; a page without any clear block is judged by the shape of its text;
where no page has any, blocks whose elements say nothing are left out.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.line_quality import LineField, fit_field
from lanedrift.llm.shared import slices

SAMPLE_PAGES = 500  # pages that the classifier is fitted on
SMOOTHNESS = 2.0
FEATURES = ("length", "share in links", "ends a sentence", "heading", "capitals", "digits", "elements")
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?>[^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)|[^>]*)(?:>|\Z)",
    re.DOTALL,
)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is no text of the page.
HIDDEN = frozenset("script style title textarea select noscript template svg math iframe object audio video canvas".split())
VOID = frozenset("area base col embed hr img input link meta source track wbr".split())
# Elements inside a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Opening one of these closes an open one of the same group in the same parent.
SIBLINGS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer "
    "footer login menu nav navbar navigation newsletter notice pagination popup promo promotion related search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)


def _meaning(name: str, rest: str) -> int:
    """1 if an element holds content, -1 if boilerplate, 0 if unclear."""
    if name in CONTENT_TAGS:
        return 1
    if name in BOILERPLATE_TAGS:
        return -1
    if name in ("body", "html") or "=" not in rest:
        return 0
    words = {w for m in HINT.finditer(rest) for w in re.split(r"[^a-z]+", unescape(m[1] or m[2] or m[3] or "").lower())}
    if words & BOILERPLATE_WORDS:
        return -1
    return int(bool(words & CONTENT_WORDS))


class Element(NamedTuple):
    name: str
    number: int
    meaning: int  # boilerplate outside makes all inside boilerplate
    heading: bool


class Block(NamedTuple):
    text: str
    meaning: int
    depth: int  # open elements around it
    common: int  # how many of them are also around the block before
    around: tuple[int, ...]  # numbers of the innermost two
    linked: int  # characters in links
    heading: bool


def blocks_of(html: str) -> list[Block]:
    """The blocks of text of a page, in page order."""
    blocks, parts, linked, in_link, at, number = [], [], 0, False, 0, 0
    open_, names, common = [Element("", 0, 0, False)], Counter(), 1

    def end_block() -> None:
        nonlocal parts, linked, common
        if parts and (text := " ".join("".join(parts).split())):
            inner = open_[-1]
            blocks.append(Block(text, inner.meaning, len(open_), common, tuple(x.number for x in open_[-2:]), min(linked, len(text)), inner.heading))
            common = len(open_)
        parts, linked = [], 0

    def leave() -> str:
        nonlocal common
        name = open_.pop().name
        names[name] -= 1
        common = min(common, len(open_))
        return name

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(unescape(raw))
            linked += len(parts[-1]) * in_link

    while tag := TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name == "br":
            add(" ")
        elif name in HIDDEN and not tag["end"]:
            if not tag["rest"].endswith("/"):
                close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
        elif name in INLINE:
            if name == "a":
                in_link = not tag["end"]
        else:
            end_block()
            if tag["end"]:
                while names[name] and leave() != name:
                    pass
            elif name not in VOID:
                group = SIBLINGS.get(name)
                if open_[-1].name == "p" or group and SIBLINGS.get(open_[-1].name) == group:
                    leave()
                number += 1
                around, own = open_[-1].meaning, _meaning(name, tag["rest"])
                if name == "header" and around == 0:
                    own = -1  # of the page; an article's own header is part of it
                open_.append(Element(name, number, -1 if around < 0 else own or around, open_[-1].heading or name in HEADINGS))
                names[name] += 1
    add(html[at:])
    end_block()
    return blocks


def features_of(blocks: list[Block]) -> np.ndarray:
    rows = [
        (
            np.log1p(len(t := x.text)), x.linked / len(t), t[-1] in ".!?…\"”»", x.heading,
            sum(map(str.isupper, t)) / len(t), sum(map(str.isdigit, t)) / len(t), x.meaning,
        )
        for x in blocks
    ]
    return np.array(rows, dtype=np.float64).reshape(-1, len(FEATURES))


def ties_of(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Smoothness edges: to the next block, and to the last one before it under the same element."""
    ties, under = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, SMOOTHNESS / (1 + blocks[i - 1].depth + block.depth - 2 * block.common)))
        for element in block.around:
            if (before := under.get(element, i - 1)) < i - 1:
                ties.append((before, i, SMOOTHNESS / 4))
            under[element] = i
    return ties


def minimum_cut(leaning: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of lowest cost: against a leaning costs its size, parting tied blocks costs the tie.

    A block that leans more than all its ties together can hold keeps its side and pulls its
    neighbours; the blocks left after that go through augmenting paths.
    """
    leaning, near = list(leaning), [{} for _ in leaning]
    for a, b, weight in ties:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    label: list[bool | None] = [None] * len(leaning)
    waiting = deque(range(len(leaning)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(leaning[i]) >= sum(near[i].values()):
            label[i] = leaning[i] > 0
            for j, weight in near[i].items():
                leaning[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i, x in enumerate(label) if x is None]
    spare = {i: dict(near[i]) for i in rest}
    source, sink = {i: max(leaning[i], 0.0) for i in rest}, {i: max(-leaning[i], 0.0) for i in rest}
    while True:
        came: dict[int, int | None] = {i: None for i in rest if source[i] > 1e-12}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            if sink[i] > 1e-12:
                end = i
                break
            for j, room in spare[i].items():
                if room > 1e-12 and j not in came:
                    came[j] = i
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        flow = min([source[path[-1]], sink[end], *(spare[a][b] for b, a in zip(path, path[1:]))])
        source[path[-1]] -= flow
        sink[end] -= flow
        for b, a in zip(path, path[1:]):
            spare[a][b] -= flow
            spare[b][a] += flow
    for i in rest:
        label[i] = i in came
    return [bool(x) for x in label]


def main_texts(pages: list[str | None], classifier: LineField) -> list[str]:
    """Main text of each page: its content blocks in page order, one per line."""
    found = [blocks_of(html or "") for html in pages]
    odds = (classifier.evidence(features_of([block for blocks in found for block in blocks])) @ classifier.weights).tolist()
    at, texts = 0, []
    for blocks in found:
        kept = minimum_cut(odds[at : at + len(blocks)], ties_of(blocks))
        at += len(blocks)
        texts.append("\n".join(block.text for block, is_content in zip(blocks, kept) if is_content))
    return texts


def _clear_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in slices(batches, "html"):
        clear = [block for html in part["html"] for block in blocks_of(html or "") if block.meaning]
        yield pd.DataFrame({"features": list(features_of(clear))})


def fit_blocks(clear: np.ndarray) -> LineField:
    """The classifier, from the features of clear blocks."""
    unnamed, known = clear.copy(), np.zeros((2, len(FEATURES)))
    unnamed[:, -1] = 0
    known[:, -1] = 1, -1  # what clear elements mean is known without any page
    features = np.concatenate([clear, unnamed, known])
    labels = np.concatenate([clear[:, -1], clear[:, -1], known[:, -1]]) > 0
    return fit_field(features, np.ones(len(features), dtype=np.int64), labels.astype(np.int64))


def fit_classifier(pages: DataFrame) -> LineField:
    """The classifier, from the clear blocks of up to ``SAMPLE_PAGES`` pages chosen by a hash of their id."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES).distinct()
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").limit(SAMPLE_PAGES).select("html")
    blocks = sample.mapInPandas(_clear_blocks, "features array<double>").toPandas()["features"]
    return fit_blocks(np.stack(blocks.to_numpy()) if len(blocks) else np.empty((0, len(FEATURES))))


def extract_main_text(pages: DataFrame, classifier: LineField | None = None) -> DataFrame:
    """``page_id, url, text`` of every page."""
    classifier = classifier or fit_classifier(pages)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, "html"):
            yield part.assign(text=main_texts(part["html"].tolist(), classifier)).drop(columns="html")

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
