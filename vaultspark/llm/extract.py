"""Main text of web pages: flat text blocks judged by a decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                  r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^"'<>]|"[^"]*"|'[^']*')*+|[^>]*+)>|<[!?][^>]*>""", re.I | re.S)
_BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol "
                    "p pre section summary table tbody td tfoot th thead title tr ul".split())
_VOID = frozenset("hr br img input meta link base area col embed source track wbr".split())
#: Elements that stay open until they are closed, and what they say of their text.
_ARTICLE = frozenset(("article", "main"))
_FRAME = frozenset("aside button dialog footer form head header menu nav title".split())
_DIVISIONS = frozenset("div section ul ol table details blockquote p span td li figure".split())
#: Words in a class, id or role that mark parts around an article.
_AROUND = re.compile(r"\b(?:ads?|advert\w*|banner|breadcrumbs?|byline|comments?|consent|cookies?|disqus|footer|gdpr|header|"
                     r"login|masthead|menu|nav\w*|newsletter|notice|pagination|popup|promo\w*|recommend\w*|related|"
                     r"replies|reply|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget)\b", re.I)
#: Parts of a name that say what an element has or is about, not what it is: has-sidebar, tag-social.
_ABOUT = re.compile(r"(?:^|-)(?:has|no|not|with|without|tag|category|topic)-", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Block(NamedTuple):
    """A stretch of text between block elements."""

    text: str
    words: int
    linked: int
    article: bool
    around: bool


#: Pages labelled by hand, one a line, as their blocks in order: words, link density (%) after a slash, ``a`` in an article
#: element, ``r`` in a part named as around it (menu, header, footer, notice, advert, form, comments), and ``+`` for main text.
LABELLED = """
12r 1/100r 1/100r 1/100r 9r 12a+ 60a+ 45a+ 3a+ 1a+ 80a+ 20a+ 9r
6r 2/100r 2/100r 8a+ 40/20a+ 6/100a+ 50a+ 1a+ 30/60a+ 25a+ 4/100a 3/100a 5/100a 40r 25r 10r
1/100r 20r 12r 9a+ 8a+ 60a+ 2a+ 7a+ 45/5a+ 14r 35r 8r
5r 10a+ 30/100a+ 25a+ 14/90a+ 18a+ 12/100a+ 33/50a+ 6a+ 11r
5r 12a+ 45a+ 30/80a+ 35a+ 9r
9a+ 40a+ 20/100a+ 14a+ 8r
6a+ 9a+ 2a+ 7r
3/100r 1a+ 5r
8a+ 50a+ 4/100a+ 30a+ 3r 9a+ 40a+ 2a+ 15a+ 60r
2 3/100 3/100 2/100 4/75 5/60 7+ 40+ 60/5+ 35+ 20/10+ 50+ 12+ 45+ 4/100 6/80 3/100 8
3/100 3/100 2/100 5+ 7+ 30+ 3+ 45/30+ 55+ 4/100 4/100 3/100 4
2/100 45+ 30/60+ 5+ 28+ 5/100 3/100 2/100
4/100 4/100 6+ 90+ 8+ 70+ 5/100 3/100
90+
30+ 50+
9+ 12+ 6+ 40+
50/90 10/90 12/95 30/85
8r 40r 9r 70r 60r 3r
20r 70r 4/50r 60r
"""


def labelled_blocks() -> np.ndarray:
    """What the tree sees of each labelled block, and its label; each page also stands without what surrounds its main text."""
    rows = []
    for line in LABELLED.strip().splitlines():
        found = [re.fullmatch(r"(\d+)(?:/(\d+))?(a?)(r?)(\+?)", block).groups("0") for block in line.split()]
        blocks = [(int(words), int(linked), article == "a", around == "r", main == "+") for words, linked, article, around, main in found]
        main = [i for i, block in enumerate(blocks) if block[4]] or [0, len(blocks) - 1]
        for page in (blocks, blocks[: main[-1] + 1], blocks[main[0]:], blocks[main[0]: main[-1] + 1]):
            sizes = [(0, 0), *(block[:2] for block in page), (0, 0)]
            rows += [(*sizes[i], *sizes[i + 1], *sizes[i + 2], *block[2:]) for i, block in enumerate(page)]
    return np.array(rows, float)


class Tree(NamedTuple):
    """A node: rows with ``feature`` at most ``limit`` go to ``low``, others to ``high``; a leaf has a verdict."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A classification tree that lowers the Gini impurity most at each split."""
    main, best = bool(labels.mean() >= 0.5), None
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean())
    if depth and 0 < labels.mean() < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= limit
                cost = impurity(labels[low]) + impurity(labels[~low])
                if best is None or cost < best[0] - 1e-9:
                    best = cost, feature, float(limit), low
    if best is None:
        return Tree(main)
    _, feature, limit, low = best
    return Tree(main, feature, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


@lru_cache(maxsize=1)
def trained_tree() -> Tree:
    """The tree grown on the labelled pages."""
    table = labelled_blocks()
    return grow_tree(table[:, :8], table[:, 8])


def _named_around(attributes: str) -> bool:
    """Whether one of an element's names marks a part around an article."""
    names = " ".join(_NAMES.findall(attributes)).replace("_", "-")
    return bool(_AROUND.search(names)) and any(_AROUND.search(n) and not _ABOUT.search(n) for n in re.split(r"[\s\"']+", names))


def _without_wrappers(blocks: list[Block], marks: list[tuple[int, ...]], named: set[int]) -> list[Block]:
    """The blocks, around the article if one of their marks stands.

    A name does not count for an element, from the outermost on, that holds the page's only article element, or
    nearly all text beside links that is not marked: that is a wrapper of the whole page.
    """
    words, articles = dict.fromkeys(named, 0), set()
    for block, own in zip(blocks, marks, strict=True):
        for mark in own:
            if mark in named:
                words[mark] += block.words - block.linked
                if block.article:
                    articles.add(mark)
    total, dropped = sum(b.words - b.linked for b in blocks), set()
    plain = None
    for mark in sorted(named):
        if 2 * words[mark] <= total and mark not in articles:
            continue
        if plain is None:
            plain = [b for b, own in zip(blocks, marks, strict=True) if dropped.issuperset(own)]
            outside, article = sum(b.words - b.linked for b in plain), any(b.article for b in plain)
        if mark in articles and not article or 2 * words[mark] > total and words[mark] > 9 * outside:
            dropped.add(mark)
            plain = None
    return [b._replace(around=not dropped.issuperset(own)) for b, own in zip(blocks, marks, strict=True)]


def text_blocks(page: str) -> list[Block]:
    """The page's visible text in flat blocks, with references decoded and white space joined."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, bool, int]] = []  # elements that say something of their text: name, article, number if around
    marks: list[tuple[int, ...]] = []  # for each block, the numbers of its elements
    named: set[int] = set()  # those that only a name marks
    number = 0
    link = False
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, text.count(" ") + 1, len(html.unescape(" ".join(linked)).split()),
                             any(o[1] for o in open_), False))
            marks.append(tuple(o[2] for o in open_ if o[2]))
        parts.clear()
        linked.clear()

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at: tag.start()])
            if link:
                linked.append(parts[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            link = not tag[2]
        elif name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            close()
        if name in _VOID:
            continue
        if tag[2]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    if name in _BLOCKS or open_[i][1] or open_[i][2]:
                        close()
                    del open_[i:]
                    break
        elif name in _ARTICLE or name in _FRAME or name in _DIVISIONS:
            titled = name == "header" and any(o[1] for o in open_)  # an article's own heading
            framed = name in _FRAME and not titled
            around = framed or name not in _ARTICLE and "=" in (tag[4] or "") and _named_around(tag[4])
            if around:
                number += 1
                if not framed or name == "form":  # some sites have the whole page in a form
                    named.add(number)
                if name not in _BLOCKS:
                    close()
            open_.append((name, name in _ARTICLE, number if around else 0))
    if at < len(page):
        parts.append(page[at:])
    close()
    return _without_wrappers(out, marks, named)


def main_text(page: str, tree: Tree) -> str:
    """The blocks that the tree takes for main text, one per line."""
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *((b.words, 100 * b.linked / b.words) for b in blocks), (0, 0.0)]
    kept = []
    for i, block in enumerate(blocks):
        row = (*sizes[i], *sizes[i + 1], *sizes[i + 2], block.article, block.around)
        node = tree
        while node.feature >= 0:
            node = node.low if row[node.feature] <= node.limit else node.high
        if node.main:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
                 ) -> DataFrame:
    """One row per page: id, url, text (its article, one block per line; empty if there is none) and n_chars.

    Null and empty pages have an empty text.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = trained_tree()
        for batch in batches:
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.col(html_column).cast("string").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_column, "url": url_column}))
