"""Main text of web pages: flat text blocks, sorted out by a small decision tree.

A page is read as a flat row of text blocks. For each block the tree sees its
words and link density, those of the blocks before and after, whether it is a
heading, and in what kind of region of the page it stands. The tree is trained
on the labelled table below. What an element is called never hides a page's
text: a region that holds most of it counts as its body, whatever its name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|$)|<(?=/?[a-zA-Z])[^>]*(?:>|$)""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

# Elements whose content is never read.
UNREAD = frozenset("script style noscript template title svg math iframe object canvas audio video select button textarea map".split())
# Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that take no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that hold no article.
APART = frozenset("nav aside footer menu dialog".split())
# Words in class, id or role that name such regions.
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist
consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
notices notification pagination pager popup promo promoted promotion recommended related replies search share sharing sidebar signup
skip social sponsor sponsored subscribe subscription teaser toolbar widget widgets""".split())
READER_NAMES = frozenset("comment comments commentlist disqus replies".split())
# Words that only say what a named region looks like or where it stands, as in comment-list or left-sidebar-box.
SHAPES = frozenset("""area bar block bottom box button buttons column container form group inner item items left link links list
module outer panel posts right row section slot top unit wrap wrapper""".split())
# Words that turn a name into a trait of the element, as in no-sidebar.
TRAITS = frozenset("has hide is no not show with without".split())

# Kinds of region, as the tree sees them. What is CLOSED (menus, footers, readers' comments) holds no
# article at any depth; what is only named or shaped like an ASIDE may.
CLOSED, ASIDE, PLAIN, BODY, ARTICLE = -2, -1, 0, 1, 2
BODY_SHARE = 0.6  # of a page's unlinked words, that make an element its body
BODY_WORDS = 100  # words that an aside region must hold to pass for the body

# Labelled blocks: region, heading, words and link density of the block, the one before and the one
# after; 1 where the block belongs to the main text.
LABELLED = np.array([
    [2, 1, 6, 0.0, 0, 0.0, 60, 0.0, 1], [2, 0, 80, 0.0, 6, 0.0, 45, 0.0, 1], [2, 0, 1, 0.0, 70, 0.0, 30, 0.0, 1],
    [2, 0, 3, 0.0, 2, 0.0, 4, 0.0, 1], [2, 0, 12, 0.2, 90, 0.0, 40, 0.1, 1], [2, 0, 4, 1.0, 50, 0.0, 60, 0.0, 1],
    [2, 0, 2, 0.0, 0, 0.0, 0, 0.0, 1], [2, 1, 3, 1.0, 0, 0.0, 80, 0.0, 1], [2, 0, 25, 0.6, 30, 0.0, 20, 0.0, 1],
    [2, 0, 9, 0.0, 5, 1.0, 40, 0.0, 1], [2, 0, 150, 0.05, 12, 0.0, 8, 0.0, 1], [2, 0, 7, 0.0, 40, 0.0, 4, 1.0, 1],
    [2, 0, 5, 1.0, 6, 1.0, 4, 1.0, 1], [2, 0, 3, 1.0, 3, 1.0, 30, 0.0, 1],
    [1, 1, 6, 0.0, 0, 0.0, 60, 0.0, 1], [1, 1, 5, 0.0, 2, 1.0, 40, 0.0, 1], [1, 0, 70, 0.0, 5, 0.0, 50, 0.0, 1],
    [1, 0, 3, 0.0, 4, 0.0, 5, 0.0, 1], [1, 0, 4, 0.0, 40, 0.0, 0, 0.0, 1], [1, 0, 4, 1.0, 50, 0.0, 60, 0.0, 1],
    [1, 0, 2, 1.0, 12, 0.0, 9, 0.0, 1], [1, 0, 30, 0.3, 2, 1.0, 3, 1.0, 1], [1, 0, 8, 0.0, 3, 1.0, 50, 0.0, 1],
    [1, 1, 2, 0.0, 30, 0.0, 4, 0.0, 1], [1, 0, 20, 0.1, 30, 0.0, 2, 1.0, 1], [1, 0, 60, 0.0, 0, 0.0, 0, 0.0, 1],
    [1, 0, 3, 1.0, 1, 0.0, 150, 0.0, 1], [1, 0, 3, 1.0, 2, 0.0, 4, 0.0, 1], [1, 0, 4, 1.0, 9, 0.0, 80, 0.0, 1],
    [1, 0, 1, 0.0, 2, 0.0, 3, 1.0, 1], [1, 0, 2, 0.0, 6, 0.0, 4, 1.0, 1], [1, 0, 1, 0.0, 1, 0.0, 1, 0.0, 1],
    [1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0], [1, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0], [1, 0, 1, 1.0, 1, 1.0, 60, 0.0, 0],
    [1, 0, 2, 1.0, 1, 1.0, 6, 0.0, 0], [1, 0, 2, 1.0, 50, 0.0, 1, 1.0, 0], [1, 0, 3, 1.0, 2, 1.0, 0, 0.0, 0],
    [1, 0, 5, 0.9, 4, 1.0, 3, 1.0, 0], [1, 0, 12, 1.0, 9, 1.0, 14, 1.0, 0],
    [0, 0, 60, 0.0, 5, 0.0, 50, 0.0, 1], [0, 0, 35, 0.1, 2, 1.0, 40, 0.0, 1], [0, 0, 22, 0.0, 30, 0.0, 3, 1.0, 1],
    [0, 0, 6, 0.0, 45, 0.0, 50, 0.0, 1], [0, 1, 5, 0.0, 2, 1.0, 55, 0.0, 1], [0, 1, 7, 0.0, 0, 0.0, 30, 0.0, 1],
    [0, 0, 120, 0.2, 40, 0.0, 1, 1.0, 1], [0, 0, 8, 0.0, 60, 0.0, 35, 0.0, 1], [0, 0, 15, 0.0, 25, 0.0, 0, 0.0, 1],
    [0, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0], [0, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0], [0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 0],
    [0, 0, 9, 0.9, 4, 1.0, 50, 0.0, 0], [0, 0, 30, 0.8, 3, 1.0, 5, 1.0, 0], [0, 1, 2, 0.0, 30, 0.0, 3, 1.0, 0],
    [0, 0, 5, 0.0, 4, 0.0, 2, 1.0, 0], [0, 0, 4, 0.5, 3, 0.0, 0, 0.0, 0], [0, 1, 3, 1.0, 2, 1.0, 4, 1.0, 0],
    [-1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0], [-1, 0, 90, 0.0, 4, 0.0, 60, 0.0, 0], [-1, 0, 14, 0.0, 3, 1.0, 7, 0.0, 0],
    [-1, 1, 2, 0.0, 0, 0.0, 40, 0.0, 0], [-1, 0, 12, 0.1, 50, 0.0, 0, 0.0, 0], [-1, 0, 40, 0.0, 70, 0.0, 80, 0.0, 0],
    [-1, 0, 5, 0.0, 6, 0.0, 5, 0.0, 0], [-1, 0, 25, 0.5, 1, 1.0, 9, 0.0, 0],
    [-2, 0, 40, 0.0, 3, 0.0, 30, 0.0, 0], [-2, 0, 3, 0.0, 30, 0.0, 45, 0.0, 0], [-2, 1, 2, 0.0, 50, 0.0, 4, 0.0, 0],
])


@dataclass
class Block:
    """Text between two elements that break lines; ``element`` is the number of the innermost one around it."""

    element: int
    heading: bool
    parts: list[tuple[str, bool]] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join([unescape(s) for s, _ in self.parts]).split())

    def words(self) -> tuple[int, float]:
        """Words, and the share of them inside links."""
        counts = [(len(unescape(s).split()), linked) for s, linked in self.parts]
        total = sum(n for n, _ in counts)
        return total, sum(n for n, linked in counts if linked) / total if total else 0.0


def named_region(attributes: str) -> int | None:
    """The kind of region that an element's class, id or role names: CLOSED, ASIDE or none."""
    kind = None
    for found in ATTRIBUTE.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
            if not words or words[0] in TRAITS:
                continue
            while len(words) > 1 and words[-1] in SHAPES:
                words.pop()
            if words[-1] in READER_NAMES:
                return CLOSED
            if words[-1] in ASIDE_NAMES:
                kind = ASIDE
    return kind


@dataclass
class Page:
    """A page's blocks, and its elements as they were opened: parent's number and own kind of region, if any."""

    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    kinds: list[int | None] = field(default_factory=lambda: [None])

    def open(self, parent: int, name: str, attributes: str, in_article: bool) -> int:
        """The number of a new element, or of its parent where it makes no difference to the region."""
        kind = None
        if name in APART:
            kind = CLOSED
        elif name not in ("html", "body") and attributes and not attributes.isspace():
            kind = named_region(attributes)
        if kind is None and name in ("article", "main"):
            kind = ARTICLE
        elif kind is None and (name == "form" or name == "header" and not in_article):
            kind = ASIDE
        if kind is None and name in INLINE:
            return parent
        self.parents.append(parent)
        self.kinds.append(kind)
        return len(self.parents) - 1

    def regions(self, sizes: list[tuple[int, float]]) -> list[int]:
        """The kind of region of each block, given its words and link density.

        Elements are numbered in page order, so one pass from the last to the
        first adds their words up, and one from the first to the last hands kinds down.
        """
        plain = [round(n * (1 - linked)) for n, linked in sizes]
        held = self._held(plain)
        body_size = max(BODY_WORDS, BODY_SHARE * held[0])
        kinds = [PLAIN] * len(held)
        for i in range(1, len(held)):
            around, own = kinds[self.parents[i]], self.kinds[i]
            if own == ASIDE and held[i] >= body_size:
                own = None  # the page itself stands in it
            kinds[i] = around if own is None or around == CLOSED else own
        found = [kinds[b.element] for b in self.blocks]
        if ARTICLE in found:
            return found
        held = self._held([n if kind == PLAIN else 0 for n, kind in zip(plain, found, strict=True)])
        body = max(i for i, n in enumerate(held) if n >= BODY_SHARE * held[0])
        inside = [i == body for i in range(len(held))]
        for i in range(body + 1, len(held)):
            inside[i] = inside[self.parents[i]]
        return [BODY if kind == PLAIN and inside[b.element] else kind for b, kind in zip(self.blocks, found, strict=True)]

    def _held(self, words: list[int]) -> list[int]:
        """Each element's words, given those of the blocks."""
        held = [0] * len(self.parents)
        for block, n in zip(self.blocks, words, strict=True):
            held[block.element] += n
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] += held[i]
        return held


def read_page(html: str) -> Page:
    """The non-empty text blocks of a page in order, in time proportional to its length.

    Missing and stray end tags are tolerated.
    """
    page, links, at, skipping = Page(), 0, 0, None
    stack: list[tuple[str, int]] = [("", 0)]  # open elements: name and number
    depths: dict[str, list[int]] = {}  # where each name stands in the stack
    block = Block(0, False)

    def end_block(element: int, heading: bool = False) -> None:
        nonlocal block
        if any(not s.isspace() for s, _ in block.parts):
            page.blocks.append(block)
        block = Block(element, heading)

    for tag in MARKUP.finditer(html):
        if tag.start() < at:
            continue  # inside a script
        if skipping is None and tag.start() > at:
            block.parts.append((html[at : tag.start()], links > 0))
        at, name, ends = tag.end(), (tag[2] or "").lower(), bool(tag[1])
        if not name:
            continue
        if skipping == "head" and (ends and name == "head" or not ends and name not in IN_HEAD):
            skipping = None
        elif skipping == name and ends:
            skipping = None
            continue
        if name in ("script", "style", "textarea", "title") and not ends:  # raw text up to the end tag
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skipping is not None:
            continue
        if name == "head" or name in UNREAD:
            if not ends and not tag[3].rstrip().endswith("/"):
                skipping = name
            continue
        if name == "a":
            links = 0 if ends else 1
        elif name == "br":
            block.parts.append((" ", links > 0))
        element = stack[-1][1]
        if ends:
            if not depths.get(name):
                if name not in INLINE:
                    end_block(element)
                continue
            place = depths[name][-1]
            while len(stack) > place:
                depths[stack.pop()[0]].pop()
            end_block(stack[-1][1])
            continue
        opened = page.open(element, name, tag[3], bool(depths.get("article") or depths.get("main"))) if name not in VOID else element
        if name in INLINE and opened == element:
            continue
        if name not in VOID and name != "p":
            depths.setdefault(name, []).append(len(stack))
            stack.append((name, opened))
        end_block(opened, heading=re.fullmatch("h[1-6]", name) is not None)
    if skipping is None and at < len(html):
        block.parts.append((html[at:], links > 0))
    end_block(0)
    return page


def train_tree(table: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree over all columns but the last: (column, limit, at most, above), or a label.

    Each split is the one that leaves the least Gini impurity.
    """
    labels = table[:, -1]
    if depth == 0 or labels.min() == labels.max():
        return int(labels.mean() >= 0.5)
    best = (len(table) * 2.0, 0, 0.0)
    for column in range(table.shape[1] - 1):
        values = np.unique(table[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = table[:, column] <= limit
            mixed = sum(n * p * (1 - p) for n, p in ((low.sum(), labels[low].mean()), ((~low).sum(), labels[~low].mean())))
            best = min(best, (mixed, column, limit))
    _, column, limit = best
    low = table[:, column] <= limit
    if low.all() or not low.any():
        return int(labels.mean() >= 0.5)
    return column, limit, train_tree(table[low], depth - 1), train_tree(table[~low], depth - 1)


def decide(tree: tuple | int, row: list[float]) -> int:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def page_text(html: str, tree: tuple | int) -> str:
    """The main text: its blocks in page order, an empty line between them."""
    page = read_page(html)
    sizes = [b.words() for b in page.blocks]
    around = [(0, 0.0), *sizes, (0, 0.0)]
    kept = [
        block.text() for i, (block, region) in enumerate(zip(page.blocks, page.regions(sizes), strict=True))
        if decide(tree, [region, block.heading, *around[i + 1], *around[i], *around[i + 2]])
    ]
    return "\n\n".join(t for t in kept if t)


def main_text(html: Column) -> Column:
    """The main text of a column of pages; an empty string for NULL and for pages without one."""
    tree = train_tree(LABELLED)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(p or "", tree) for p in pages], dtype="object")

    return extract(html)
