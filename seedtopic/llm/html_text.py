"""Main text of web pages: boosted trees judge the blocks of a page, a consistent choice keeps the article.

A page becomes a tree of its block elements.  Trees that were trained on composed
layouts give each block the odds of holding article text.  A block can only be
kept if the blocks around it are kept, so the most likely choice that obeys this
is found from the leaves up.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedtopic.llm.trees import BoostedTrees, boost
from seedtopic.llm.words import text_chunks

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as part of an article.
HIDDEN = frozenset("head title script style template noscript svg select textarea button iframe object".split())
#: Elements that a head can hold; anything else ends it, because its end tag can be left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta script style template noscript noframes".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A start tag that closes an open element, up to the nearest element that holds it.
CLOSES = {
    **{tag: ({"p"}, frozenset()) for tag in BLOCKS},
    "li": ({"li", "p"}, frozenset({"ul", "ol", "menu"})),
    "dt": ({"dt", "dd", "p"}, frozenset({"dl"})),
    "dd": ({"dt", "dd", "p"}, frozenset({"dl"})),
    "tr": ({"tr", "td", "th", "p"}, frozenset({"table"})),
    "td": ({"td", "th", "p"}, frozenset({"tr", "table"})),
    "th": ({"td", "th", "p"}, frozenset({"tr", "table"})),
}
#: Words in class, id and role that name what surrounds an article, and those that name the article.
AROUND = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies copyright disqus footer form header "
    "legal login masthead menu nav navbar navigation newsletter notice pagination popup promo related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
ARTICLE = frozenset("article articlebody blog body content entry main page post story text".split())
NAMED = {"nav": 1, "footer": 1, "aside": 1, "form": 1, "header": 1, "menu": 1, "fieldset": 1, "article": -1, "main": -1}
#: Made-up pages that the trees learn from, and made-up texts that fill them.
LAYOUTS, FILLERS = 600, 60


class Page(HTMLParser):
    """The blocks of a page in order, each after the block around it, and the text of each stretch of a block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.around, self.article = [-1], ["html"], [0], [0]
        self.chars, self.link_chars, self.commas, self.inline = [0], [0], [0], [0]
        self.stretches: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = []  # elements that are open, and the block each belongs to
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag in open, and of all blocks under ""
        self.block, self.hidden, self.link, self.broken = 0, 0, False, True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head(anywhere=tag == "body")
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            self.broken = True
            closed, within = CLOSES[tag]
            border = max(self._last(t) for t in (*within, "table"))
            above = [self.places[t][k] for t in closed if (k := bisect_right(self.places[t], border)) < len(self.places[t])]
            if above:
                self._close_from(min(above))
        if tag in EMPTY:
            return
        if tag == "a":
            self.link = True
        elif tag in BLOCKS:
            words = set(re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
            self.parent.append(self.block)
            self.block = len(self.tag)
            self.tag.append(tag)
            self.around.append(len(words & AROUND))
            self.article.append(len(words & ARTICLE))
            for counts in (self.chars, self.link_chars, self.commas, self.inline):
                counts.append(0)
        else:
            self.inline[self.block] += 1
        self.hidden += tag in HIDDEN
        for name in (tag, "") if tag in BLOCKS else (tag,):
            self.places[name].append(len(self.open))
        self.open.append((tag, self.block))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        if tag in BLOCKS:
            self.broken = True
        if (last := self._last(tag)) >= 0 and (tag in BLOCKS or last > self._last("")):
            self._close_from(last)

    def _last(self, tag: str) -> int:
        """The place of the innermost open element with this tag; -1 if there is none."""
        return self.places[tag][-1] if self.places[tag] else -1

    def _close_from(self, k: int) -> None:
        while len(self.open) > k:
            tag, _ = self.open.pop()
            self.hidden -= tag in HIDDEN
            for name in (tag, "") if tag in BLOCKS else (tag,):
                self.places[name].pop()
        self.block = self.open[-1][1] if self.open else 0

    def _end_head(self, anywhere: bool) -> None:
        """Close a head that is the innermost open element, or one that is open ``anywhere``."""
        last = self._last("head")
        if last >= 0 and (anywhere or last == len(self.open) - 1):
            self._close_from(last)

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head(anywhere=False)
        if self.hidden:
            return
        if self.broken:
            self.stretches.append((self.block, []))
            self.broken = False
        self.stretches[-1][1].append(data)
        self.chars[self.block] += len(data)
        self.link_chars[self.block] += len(data) * self.link
        self.commas[self.block] += data.count(",") + data.count(".")

    def features(self) -> np.ndarray:
        """A row for each block: names, tag, depth, density of its subtree and how it compares with its siblings."""
        n = len(self.tag)
        subtree = np.array([self.chars, self.link_chars, self.commas, self.inline, [1] * n], dtype=float)
        depth, above, children, same = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        kinds: dict[tuple[int, str], int] = {}
        named = [a - b + 2 * NAMED.get(t, 0) for a, b, t in zip(self.around, self.article, self.tag, strict=True)]
        for k in range(1, n):
            p = self.parent[k]
            depth[k], above[k] = depth[p] + 1, max(above[p], named[p])
            children[p] += 1
            kinds[p, self.tag[k]] = kinds.get((p, self.tag[k]), 0) + 1
        for k in range(n - 1, 0, -1):
            subtree[:, self.parent[k]] += subtree[:, k]
            same[k] = kinds[self.parent[k], self.tag[k]]
        chars, links, commas, inline, blocks = subtree
        parent = np.maximum(self.parent, 0)
        size = np.maximum(chars, 1)
        tags = [[t == x for t in self.tag] for x in ("p", "li", "div")] + [[t[0] == "h" and t[1:].isdigit() for t in self.tag]]
        columns = [named, self.around, self.article, above, depth, np.log1p(chars), links / size, commas / size, chars / (blocks + inline)]
        columns += [chars / np.maximum(chars[parent], 1), chars / max(chars[0], 1), children, same, children[parent], *tags]
        return np.array(columns, dtype=float).T

    def article_blocks(self, log_odds: np.ndarray) -> np.ndarray:
        """The most likely choice of blocks in which a block is only kept inside kept blocks."""
        keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
        for k in range(len(keep) - 1, 0, -1):
            drop[self.parent[k]] += drop[k]
            keep[self.parent[k]] += max(keep[k], drop[k])
        kept = keep > drop
        for k in range(1, len(kept)):
            kept[k] &= kept[self.parent[k]]
        return kept

    def text(self, kept: np.ndarray) -> str:
        blocks = (" ".join("".join(parts).split()) for block, parts in self.stretches if kept[block])
        return "\n\n".join(b for b in blocks if b)


def _layout(draw: random.Random, texts: list[str]) -> tuple[str, set[str]]:
    """A made-up page around some texts, and the marks of the blocks that hold article text."""
    marks: set[str] = set()
    number = iter(range(10**6))

    def element(tag: str, name: str, inner: str, good: bool) -> str:
        mark = f"m{next(number)}"
        marks.update([mark] if good else [])
        return f'<{tag} class="{name}" data-mark="{mark}">{inner}</{tag}>'

    def some(least: int, most: int) -> str:
        words = draw.choice(texts).split()
        at = draw.randrange(len(words))
        return " ".join((words[at:] + words)[: draw.randint(least, most)])

    def links(tag: str) -> str:
        items = "".join(element("li", "", f'<a href="#">{some(1, 4)}</a>', False) for _ in range(draw.randint(2, 9)))
        return element(tag, draw.choice(("", "menu", "links", "navbar")), element("ul", "", items, False), False)

    def clutter() -> str:
        kind = draw.randrange(7)
        if kind == 0:
            return links(draw.choice(("nav", "div", "aside")))
        if kind == 1:
            return element("form", "", f"{some(1, 6)} <input> {element('p', '', some(2, 9), False)}", False)
        if kind == 2:  # reader comments look most like an article
            replies = "".join(element(draw.choice(("div", "li")), draw.choice(("comment", "reply", "")), element("p", "", some(5, 80), False), False) for _ in range(draw.randint(1, 6)))
            return element(draw.choice(("section", "div", "ol")), draw.choice(("comments", "replies", "comment-list")), replies, False)
        tag, name = draw.choice((("footer", ""), ("header", ""), ("aside", ""), *(("div", x) for x in sorted(AROUND))))
        inner = some(2, 40)
        return element(tag, name, element("p", "", inner, False) if draw.random() < 0.5 else inner, False)

    def paragraph() -> str:
        kind = draw.random()
        if kind < 0.1:
            return element("ul", "", "".join(element("li", "", some(3, 30), True) for _ in range(draw.randint(2, 5))), True)
        if kind < 0.2:
            return element(draw.choice(("h2", "h3", "blockquote", "pre")), "", some(2, 25), True)
        inner = some(1, 150)
        return element("p", "", f"{inner} <a href='#'>{some(1, 3)}</a> {some(1, 20)}" if kind < 0.4 else f"<b>{inner}</b>" if kind < 0.5 else inner, True)

    body = [element("h1", "", some(2, 14), True)] + [paragraph() for _ in range(draw.choice((0, 1, 1, 2, 4, 8, 16)))]
    if draw.random() < 0.4:
        body.insert(draw.randint(1, len(body)), clutter())
    tag, name = draw.choice((("article", ""), ("main", ""), ("article", "post"), *(("div", x) for x in sorted(ARTICLE)), ("div", "")))
    page = element(tag, name, "".join(body), True)
    for _ in range(draw.randrange(3)):
        page = element("div", draw.choice(("", "container", "wrapper", "row", "page")), page + clutter() * draw.randrange(2), True)
    around = [clutter() for _ in range(draw.randrange(7))]
    at = draw.randint(0, len(around))
    return "<body>" + "".join(around[:at]) + page + "".join(around[at:]) + "</body>", marks


class _MarkedPage(Page):
    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        before = len(self.tag)
        super().handle_starttag(tag, attrs)
        if len(self.tag) > before:
            self.__dict__.setdefault("marks", []).append(dict(attrs).get("data-mark", "body"))


def _made_up_text(draw: random.Random) -> str:
    words = ["".join(draw.choices("aeiounrstlmdk", k=draw.randint(1, 9))) for _ in range(300)]
    return " ".join(word + draw.choice(("", "", "", "", "", "", "", ",", ".")) for word in words)


@cache
def train_page_model() -> BoostedTrees:
    """Train on layouts that are composed from usual page parts; always gives the same trees."""
    draw, rows, labels = random.Random(1), [], []
    texts = [_made_up_text(draw) for _ in range(FILLERS)]
    for _ in range(LAYOUTS):
        html, good = _layout(draw, texts)
        page = _MarkedPage(html)
        rows.append(page.features()[1:])
        labels += [mark in good or mark == "body" for mark in page.marks]
    return boost(np.concatenate(rows), np.array(labels, dtype=float))


def extract_text(pages: DataFrame, model: BoostedTrees, html_col: str = "html") -> DataFrame:
    """The row as struct ``page`` and ``text``: the blocks of its article, with an empty line between them.

    White space within a block is one blank; character references are decoded.  A
    null or empty page, and one without an article, has an empty text.  Broken
    markup is read as far as it can be.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    whole = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "html", row_cost=1000):
            found = [Page(h or "") for h in batch.column("html").to_pylist()]
            features = [p.features() for p in found]
            odds = np.split(shared.value.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
            for o in odds:
                o[0] = 50  # the root holds all blocks
            texts = [p.text(p.article_blocks(o)) for p, o in zip(found, odds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    return whole.mapInArrow(extract, f"page {whole.schema['page'].dataType.simpleString()}, text string")
