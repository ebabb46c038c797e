"""The main text of web pages, found by a linear-chain conditional random field over their text blocks.

A page is cut into leaf blocks in page order.  Each block is described by the
tags and the class and id words of its ancestors and by its text.  The field
weighs these features together with the labels of neighbouring blocks, and
Viterbi's algorithm picks the most likely labelling of the whole page.

The weights are trained on labelled pages.  By default these are built from
page layouts in ``tidewatch.llm.page_layouts``; pages labelled by hand can be
given instead.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.page_layouts import labelled_pages
from tidewatch.sources.tables import table_path

FEATURE_BITS = 13
EPOCHS = 25

# Elements that start a block of text; all others stand inside one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul".split())
# Elements whose content is never text of the page.
SILENT_TAGS = frozenset("script style template noscript head title svg math iframe object canvas audio video textarea".split())
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element on the left ends when one of those on the right starts.
CLOSED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_SPACE = re.compile(r"\s+")
_WORDS = re.compile(r"[a-z]+")


class BlockParser(HTMLParser):
    """Collects ``(ancestors, text, link characters)`` of each block; broken nesting is tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.silent = self.links = self.link_chars = 0

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((tuple(hint for _, hints in self.open for hint in hints), text, self.link_chars))
        self.parts, self.link_chars = [], 0

    def _pop(self) -> None:
        tag, _ = self.open.pop()
        self.silent -= tag in SILENT_TAGS
        self.links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while any(t == "head" for t, _ in self.open):  # its end tag may be left out
                self._pop()
            inner = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in BLOCK_TAGS), None)
            if inner is not None and tag in CLOSED_BY.get(self.open[inner][0], ()):
                del self.open[inner]
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        self.open.append((tag, (f"tag:{tag}", *[f"name:{w}" for w in _WORDS.findall(names)])))
        self.silent += tag in SILENT_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if any(t == tag for t, _ in self.open):
            if tag not in BLOCK_TAGS:  # an inline element may have been left open further out
                at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
                closed = self.open[at:]
                if any(t in BLOCK_TAGS for t, _ in closed[1:]):
                    return
            while self.open:
                last = self.open[-1][0]
                self._pop()
                if last == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.link_chars += len(data.strip()) if self.links else 0


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


def block_features(block: tuple[tuple[str, ...], str, int]) -> np.ndarray:
    """The numbers of a block's features."""
    hints, text, link_chars = block
    words = text.count(" ") + 1
    names = {*hints, f"last:{hints[-1] if hints else ''}", f"words:{min(words.bit_length(), 7)}",
             f"links:{round(4 * min(1.0, link_chars / len(text)))}", f"stop:{text[-1] in '.!?:;\"'}",
             f"marks:{min(sum(c in '.,;' for c in text), 4)}", f"mark:{any(c in text for c in '©·»')}", "any"}
    return np.array(sorted({zlib.crc32(n.encode()) & ((1 << FEATURE_BITS) - 1) for n in names}), np.int64)


class BlockField:
    """A conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self) -> None:
        self.weights, self.moves, self.start = np.zeros((1 << FEATURE_BITS, 2)), np.zeros((2, 2)), np.zeros(2)

    def _scores(self, page: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum(0) for f in page]).reshape(-1, 2)

    def fit(self, pages: Iterable[tuple[list[np.ndarray], np.ndarray]], epochs: int = EPOCHS, rate: float = 0.1) -> None:
        """Gradient ascent on the labels' conditional likelihood, page by page, with shrinking steps."""
        pages = [p for p in pages if len(p[0])]
        squares = np.full_like(self.weights, 1e-2)
        order = np.random.default_rng(3)
        for epoch in range(epochs):
            step = rate / (1 + epoch / 10)
            for k in order.permutation(len(pages)):
                features, labels = pages[k]
                single, double = self.marginals(features)
                wrong = np.eye(2)[labels] - single
                flat, sizes = np.concatenate(features), [len(f) for f in features]
                slope = np.zeros_like(self.weights)
                np.add.at(slope, flat, np.repeat(wrong, sizes, axis=0))
                touched = np.unique(flat)
                slope = slope[touched] - 1e-4 * self.weights[touched]
                squares[touched] += slope ** 2
                self.weights[touched] += step * slope / np.sqrt(squares[touched])
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                self.moves += 0.1 * step * (seen - double)
                self.start += 0.1 * step * wrong[0]

    def marginals(self, page: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each block's labels, and expected counts of neighbouring label pairs."""
        scores = self._scores(page)
        ahead, back = scores.copy(), np.zeros_like(scores)
        ahead[0] += self.start
        for t in range(1, len(page)):
            ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + self.moves, axis=0)
        for t in range(len(page) - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.moves + scores[t + 1] + back[t + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        pairs = ahead[:-1, :, None] + self.moves + (scores[1:] + back[1:])[:, None, :] - total
        return np.exp(ahead + back - total), np.exp(pairs).sum(0)

    def label(self, page: list[np.ndarray]) -> np.ndarray:
        """The most likely labels of a page's blocks, by Viterbi's algorithm."""
        if not page:
            return np.zeros(0, np.int64)
        scores = self._scores(page)
        best, came = scores[0] + self.start, np.zeros((len(page), 2), np.int64)
        for t in range(1, len(page)):
            paths = best[:, None] + self.moves
            came[t] = paths.argmax(0)
            best = paths.max(0) + scores[t]
        labels = np.empty(len(page), np.int64)
        labels[-1] = best.argmax()
        for t in range(len(page) - 1, 0, -1):
            labels[t - 1] = came[t, labels[t]]
        return labels


def train_field(pages: Iterable[tuple[str, list[str]]]) -> BlockField:
    """Train on pages with the texts of their main blocks, in page order."""
    examples = []
    for html, main in pages:
        blocks, labels, k = page_blocks(html), [], 0
        for _, text, _ in blocks:
            hit = k < len(main) and text == main[k]
            k += hit
            labels.append(int(hit))
        examples.append(([block_features(b) for b in blocks], np.array(labels, np.int64)))
    field = BlockField()
    field.fit(examples)
    return field


def main_text(html: str | None, field: BlockField) -> str:
    """The main blocks of a page, joined by newlines; empty if there are none."""
    blocks = page_blocks(html)
    labels = field.label([block_features(b) for b in blocks])
    return "\n".join(text for (_, text, _), label in zip(blocks, labels, strict=True) if label)


def _extract(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, shared.value) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])
    return run


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    A page without main text, and a null or empty html, gives the empty
    text.  Broken markup is read as far as it goes.  Repeated rows and null
    ids are kept; other columns are ignored.
    """
    field = train_field(labelled_pages()) if field is None else field
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return pages.mapInArrow(_extract(pages.sparkSession.sparkContext.broadcast(field)), "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    texts = extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
