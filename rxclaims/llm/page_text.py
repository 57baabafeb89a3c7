"""The main text of web pages, by a conditional random field over the blocks of each page.

A page is read into leaf blocks: runs of text that no block element interrupts. Each block has features
of its text and of the elements around it, and neighbours mostly belong together. The field weighs
both, and the likeliest labels of all blocks of a page are found at once (Viterbi).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxclaims.llm.labelled_pages import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html label legend li main menu nav ol optgroup option p pre search section select summary table tbody "
    "td textarea tfoot th thead tr ul".split()
)
# Elements whose content is never shown as text.
UNSEEN = frozenset("script style template noscript title svg math object iframe audio video canvas".split())
# A new one of these ends an open one of the same kind.
SIBLINGS = frozenset("li dd dt td th tr option p".split())
# A whole tag: a slash, its name, its attributes. Only a quote behind an equals sign hides a closing mark.
OPENS = re.compile("<(/?)([a-zA-Z][^\\s/>]*)")
TAG = re.compile(OPENS.pattern + "((?:[^>=]++|=\\s*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])))*+)>")
RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "iframe")}
NAMED = re.compile("(?<![\\w-])(?:class|id|role)\\s*=\\s*(\"[^\"]*\"|'[^']*'|[^\\s>]+)", re.IGNORECASE)
NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
LEAST_PAGES = 5  # labelled pages that a feature must occur in
SHORT = 12  # words up to which a block's own words are features


@dataclass
class Block:
    text: str
    features: set[str]
    parent: int  # the number of the element around the block's own one


@dataclass
class Element:
    tag: str
    number: int
    around: frozenset[str] = field(default_factory=frozenset)


class BlockReader:
    """Gathers a page's blocks from its tags and text. Of the features of elements only ``known`` ones are
    kept, if given, so that deeply nested pages with many names cost no more than others."""

    def __init__(self, known: frozenset[str] | None = None):
        self.known = known
        self.blocks: list[Block] = []
        self.open = [Element("", 0)]
        self.counts: Counter[str] = Counter()
        self.elements, self.unseen, self.in_link = 0, "", False
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own, outer = self.open[-1], self.open[-2] if len(self.open) > 1 else self.open[-1]
            length = text.count(" ") + 1
            found = {f"is {own.tag}", f"words {min(length.bit_length(), 6)}", f"links {min(4, 5 * self.linked // len(text))}", f"ends {text[-1] in '.!?…。:'}", *own.around}
            if length <= SHORT:
                found.update(f"says {w.strip('.,:;!?').lower()}" for w in text.split(" "))
            self.blocks.append(Block(text, found if self.known is None else found & self.known, outer.number))
        self.parts, self.linked, self.in_link = [], 0, False

    def text(self, text: str) -> None:
        if not self.unseen:
            text = unescape(text)
            self.parts.append(text)
            self.linked += len(text) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag if not attributes.endswith("/") else ""
        elif tag in BLOCKS:
            self.end_block()
            last = self.open[-1].tag
            if last == "p" or (tag == last and tag in SIBLINGS):
                self._leave()
            names = {f"in {tag}"} | {f"in .{n.lower()}" for value in NAMED.findall(attributes) for n in NAME.findall(value)}
            self.elements += 1
            self.counts[tag] += 1
            around = self.open[-1].around
            added = names if self.known is None else names & self.known
            self.open.append(Element(tag, self.elements, around if added <= around else around | added))
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "hr":
            self.end_block()

    def _leave(self) -> None:
        self.counts[self.open.pop().tag] -= 1

    def end(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag in BLOCKS and self.counts[tag]:
            self.end_block()
            while self.open[-1].tag != tag:
                self._leave()
            self._leave()
        elif tag == "a":
            self.in_link = False


def read_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """The blocks of a page, read in one pass. As in a browser, a comment or tag that never ends takes the
    rest of the page with it."""
    reader, at = BlockReader(known), 0
    while (mark := html.find("<", at)) >= 0:
        if tag := TAG.match(html, mark):
            reader.text(html[at:mark])
            at, name = tag.end(), tag[2].lower()
            if tag[1]:
                reader.end(name)
            else:
                reader.start(name, tag[3])
                if name in RAW:
                    # Only its own end tag ends such an element; marks before it are text.
                    close = RAW[name].search(html, at)
                    until = close.start() if close else len(html)
                    reader.text(html[at:until])
                    at = until
        elif html[mark + 1 : mark + 2].isalpha() or html[mark + 1 : mark + 2] in ("/", "!", "?"):
            reader.text(html[at:mark])
            comment = html.startswith("<!--", mark)
            close = html.find("-->", mark + 2) if comment else -1 if OPENS.match(html, mark) else html.find(">", mark)
            if close < 0:
                at = len(html)
                break
            at = close + (3 if comment else 1)
        else:
            reader.text(html[at : mark + 1])
            at = mark + 1
    reader.text(html[at:])
    reader.end_block()
    return reader.blocks


def apart(blocks: list[Block]) -> list[int]:
    """For each block but the first, 1 if it lies in another element than the one before, else 0."""
    return [int(a.parent != b.parent) for a, b in zip(blocks, blocks[1:])]


@dataclass
class PageModel:
    """``weights`` of features for main text, and ``steps[apart][label before][label]``."""

    weights: dict[str, float]
    bias: float
    steps: list[list[list[float]]]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together: 1 for main text."""
        get = self.weights.get
        scores = [self.bias + sum([get(f, 0.0) for f in b.features]) for b in blocks]
        if not scores:
            return []
        other, main, back = 0.0, scores[0], []
        for score, step in zip(scores[1:], apart(blocks)):
            (a, b), (c, d) = self.steps[step]
            back.append((other + a < main + c, other + b < main + d))
            other, main = max(other + a, main + c), max(other + b, main + d) + score
        labels = [int(main > other)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def _chances(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one page the chance of main text for each block, and of both labels of all neighbours.

    ``scores`` are the blocks' scores for main text, ``steps`` the table for each pair of neighbours.
    """
    n = len(scores)
    own = np.exp(np.clip(np.column_stack([np.zeros(n), scores]), -30, 30))
    move = np.exp(steps)
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    forward[0] = own[0] / own[0].sum()
    for i in range(1, n):
        forward[i] = forward[i - 1] @ move[i - 1] * own[i]
        forward[i] /= forward[i].sum()
    for i in range(n - 2, -1, -1):
        backward[i] = move[i] @ (own[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    both = forward * backward
    pairs = forward[:-1, :, None] * move * (own[1:] * backward[1:])[:, None, :]
    return both[:, 1] / both.sum(1), pairs / pairs.sum((1, 2), keepdims=True)


def train_page_model(pages: Iterable[tuple[str, list[str]]], rounds: int = 60, shrink: float = 0.01) -> PageModel:
    """Fits the field to labelled pages: their HTML, and the lines of their main text. A block is main text if
    it is one of these lines."""
    read = [(read_blocks(html), {" ".join(line.split()) for line in lines}) for html, lines in pages]
    read = [(blocks, lines) for blocks, lines in read if blocks]
    seen = Counter(f for blocks, _ in read for f in set().union(*(b.features for b in blocks)))
    names = sorted(f for f, n in seen.items() if n >= LEAST_PAGES)
    number = {f: i for i, f in enumerate(names)}
    every = [b for blocks, _ in read for b in blocks]
    truth = np.array([b.text in lines for blocks, lines in read for b in blocks], float)
    rows, columns = np.array([(i, number[f]) for i, b in enumerate(every) for f in b.features if f in number]).T
    starts = np.cumsum([0, *(len(blocks) for blocks, _ in read)])
    moves = [np.array(apart(blocks), int) for blocks, _ in read]
    weights, steps = np.zeros(len(names) + 1), np.zeros((2, 2, 2))
    weight_squares, step_squares = np.full(len(weights), 1e-6), np.full(steps.shape, 1e-6)
    for _ in range(rounds):
        scores = np.bincount(rows, weights[columns], len(every)) + weights[-1]
        wrong, step_slope = np.empty(len(every)), shrink * steps
        for a, b, move in zip(starts, starts[1:], moves):
            main, pairs = _chances(scores[a:b], steps[move])
            wrong[a:b] = main - truth[a:b]
            labels = truth[a:b].astype(int)
            np.add.at(step_slope, move, pairs)
            np.add.at(step_slope, (move, labels[:-1], labels[1:]), -1)
        slope = np.append(np.bincount(columns, wrong[rows], len(names)), wrong.sum()) + shrink * weights
        weight_squares += slope**2
        step_squares += step_slope**2
        weights -= slope / np.sqrt(weight_squares)
        steps -= step_slope / np.sqrt(step_squares)
    return PageModel(dict(zip(names, weights.tolist())), float(weights[-1]), steps.tolist())


@lru_cache(maxsize=1)
def standard_model() -> PageModel:
    """The model fitted to :func:`~rxclaims.llm.labelled_pages.labelled_pages`."""
    return train_page_model(labelled_pages())


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``, the text of its main blocks, one on each line.

    Character references are decoded, and white space inside a block becomes one space. A null or empty
    page has an empty text. Broken and cut-off pages are read as far as they go. Repeated rows give a row
    each; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or standard_model())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = frozenset(model.weights)
        for batch in batches:
            texts = []
            for html in batch["html"]:
                blocks = read_blocks(html.as_py() or "", known)
                texts.append("\n".join([b.text for b, label in zip(blocks, model.labels(blocks)) if label]))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
