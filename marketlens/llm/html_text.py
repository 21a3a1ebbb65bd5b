"""Main text of web pages, found by a linear-chain conditional random field over their text blocks.

A page is read as a sequence of leaf blocks, the runs of text between block-level tags. The field weighs each
block's features (tags and names of its ancestors, length, links, punctuation) together with how likely main
text and page furniture follow each other, and the best labelling of the whole page is found by Viterbi.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.example_pages import example_pages

#: Elements inside a line of text; any other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never shown as text.
HIDDEN = frozenset("script style head title noscript template svg iframe object select textarea".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph.
BLOCKS = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li dt dd main menu nav ol p pre section table ul".split())
#: Open elements that a new one ends, if nothing but inline elements and these others lie in between.
ENDED_BY = {
    "p": ({"p"}, INLINE),
    "li": ({"li"}, INLINE | {"p", "div", "address"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, INLINE | {"p", "div", "address"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, INLINE | BLOCKS - {"table"})),
    "tr": ({"tr"}, INLINE | BLOCKS - {"table"} | {"td", "th"}),
}
#: What a page's head can hold. Its end tag may be left out: any other tag, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Words that make a name tell how a page or an article looks, such as has-sidebar or header-fixed.
LOOKS = frozenset("has no with without is show hide left right fixed visible hidden layout template enabled disabled open closed on off".split())
STEPS = 150


@dataclass
class Block:
    text: str
    features: list[str]


@dataclass(frozen=True)
class Element:
    """An open element, with what its ancestors and it tell of the text inside."""

    tag: str
    nearest: str = ""
    around: frozenset[str] = frozenset()
    linked: bool = False

    def inside(self, tag: str, names: list[str]) -> Element:
        """An element within this one. Names count by their words, unless these tell of the look."""
        if tag in INLINE:
            return Element(tag, self.nearest, self.around, self.linked or tag == "a")
        if tag in ("html", "body"):  # their names tell of the whole page
            return Element(tag, tag, self.around, self.linked)
        new = set() if tag == "p" else {f"in {tag}"}
        for name in names:
            words = re.findall("[a-z]+", name)
            if LOOKS.isdisjoint(words) or len(words) == 1:
                new.update(f"named {word}" for word in words)
        return Element(tag, tag, self.around if new <= self.around else self.around | new, self.linked)


class BlockParser(HTMLParser):
    """Collects a page's leaf blocks. Its time grows with the page's length, however deep the elements lie."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.opened: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.end_block()
            for rule in ("p" if tag in BLOCKS else None, tag if tag in ENDED_BY else None):
                if rule:
                    self._end_open(rule)
        if tag in VOID:
            return
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower().split()
        self.open.append(self.open[-1].inside(tag, names))
        self.opened[tag] += 1

    def _end_open(self, tag: str) -> None:
        """End the nearest open element that ``tag`` ends."""
        ended, between = ENDED_BY[tag]
        if not any(self.opened[t] for t in ended):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ended:
                self._close(i)
                break
            if self.open[i].tag not in between:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.opened[tag]:
            self._close(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))

    def _close(self, i: int) -> None:
        self.opened.subtract(element.tag for element in self.open[i:])
        del self.open[i:]

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not any(self.opened[tag] for tag in HIDDEN):
            self.text.append(data)
            if self.open[-1].linked:
                self.linked += len(data.strip())

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self._features(text)))
        self.text, self.linked = [], 0

    def _features(self, text: str) -> list[str]:
        """What the field knows of a block. Tags and names count for all ancestors, the nearest tag for itself too."""
        found = set(self.open[-1].around)
        found.add(f"tag {self.open[-1].nearest}")
        found.add(f"size {min(6, len(text.split()).bit_length())}")
        found.add(f"links {round(2 * self.linked / len(text))}")
        if text[-1] in ".!?":
            found.add("sentence")
        if "©" in text:
            found.add("copyright")
        return sorted(found)


def page_blocks(html: str | None) -> list[Block]:
    """The page's leaf blocks in order. Markup that is broken off or wrongly nested is read as far as it goes."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass(frozen=True)
class BlockField:
    """Weights of the field: for each feature the score of main text, and the scores of label pairs."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling, by Viterbi."""
        if not blocks:
            return []
        scores = [sum(self.weights.get(f, 0.0) for f in block.features) for block in blocks]
        best, back = (0.0, scores[0]), []
        for score in scores[1:]:
            came = [max((0, 1), key=lambda a: best[a] + self.steps[a][b]) for b in (0, 1)]
            best = tuple(best[came[b]] + self.steps[came[b]][b] + b * score for b in (0, 1))
            back.append(came)
        label = int(best[1] > best[0])
        labels = [label]
        for came in reversed(back):
            label = came[label]
            labels.append(label)
        return [bool(x) for x in reversed(labels)]

    def text(self, html: str | None) -> str:
        """The main blocks of a page, joined by spaces."""
        blocks = page_blocks(html)
        return " ".join(block.text for block, main in zip(blocks, self.main_blocks(blocks)) if main)


def train(pages: Iterable[list[tuple[str, bool]]]) -> BlockField:
    """Fit the field on labelled pages, given as lists of parts: markup, and whether it is main text.

    All pages are trained on together, by the gradient of their labellings' likelihood.
    """
    sequences, labels = [], []
    for parts in pages:
        parser, marks = BlockParser(), []
        for markup, main in parts:
            parser.feed(markup)
            parser.end_block()
            marks += [main] * (len(parser.blocks) - len(marks))
        sequences.append(parser.blocks)
        labels.append(marks)
    names = sorted({f for blocks in sequences for block in blocks for f in block.features})
    place = {name: i for i, name in enumerate(names)}
    n, longest = len(sequences), max(map(len, sequences))
    inside = np.zeros((n, longest), bool)
    truth = np.zeros((n, longest), int)
    cells, columns = [], []
    for i, (blocks, marks) in enumerate(zip(sequences, labels)):
        inside[i, : len(blocks)] = True
        truth[i, : len(blocks)] = marks
        for t, block in enumerate(blocks):
            cells += [i * longest + t] * len(block.features)
            columns += [place[f] for f in block.features]
    cells, columns = np.array(cells), np.array(columns)
    pairs = inside[:, 1:]
    seen = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    past, step_past = np.full(len(names), 1e-9), np.full((2, 2), 1e-9)  # each weight has a rate of its own
    for _ in range(STEPS):
        score = np.bincount(cells, weights[columns], n * longest).reshape(n, longest)
        node = np.stack([np.zeros_like(score), score], axis=2)
        ahead, behind = node.copy(), np.zeros_like(node)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
            ahead[:, t] = np.where(inside[:, t, None], ahead[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(steps + (node[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(inside[:, t + 1, None], after, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * inside
        joint = ahead[:, :-1, :, None] + steps + (node[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(np.where(pairs[:, :, None, None], joint, -np.inf))).sum(axis=(0, 1))
        slope = np.bincount(columns, (truth - main).ravel()[cells], len(names)) - 0.1 * weights
        step_slope = seen - expected - 0.1 * steps
        past += slope**2
        step_past += step_slope**2
        weights += 0.5 * slope / np.sqrt(past)
        steps += 0.5 * step_slope / np.sqrt(step_past)
    return BlockField(dict(zip(names, weights.tolist())), tuple(map(tuple, steps.tolist())))


@lru_cache(maxsize=1)
def default_field() -> BlockField:
    """The field trained on the library's example pages."""
    return train(example_pages())


def main_text(html: Column, field: BlockField | None = None) -> Column:
    """The main text of each page. Missing pages, and pages without any, give an empty text."""
    field = field or default_field()

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(field.text)

    return F.pandas_udf(extract, "string")(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{source.rstrip('/')}/pages.parquet")
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
