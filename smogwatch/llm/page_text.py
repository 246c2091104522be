"""Main text of web pages with a recurrent block labeller.

A page is split into its blocks of text, in page order. Each block is a
vector: hashed names from its path of tags (with classes, ids and roles),
hashed words, length and share of linked text. A bidirectional LSTM reads the
whole sequence, so a block is judged in its page's context, and the blocks
labelled as article text are joined.

The network is small and written in numpy. It is trained when the job starts,
on a bounded sample of the pages at hand: their blocks are laid out anew with
many page designs (the tables below), which gives the labels.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = re.compile(r"\s+")
NAMES = re.compile(r"[a-z]+")
# Elements that never hold text of the page.
HIDDEN = {"script", "style", "template", "noscript", "svg", "head", "title", "iframe", "object", "select", "textarea", "button"}
# Elements that can stand in a head; any other one, or text, ends a head that is still open.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that a new one of the same kind closes, and paragraphs, which any block closes.
CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # names of the enclosing elements with their classes, ids and roles
    linked: float  # share of the text inside links


class BlockReader(HTMLParser):
    """Blocks of text of a page, however badly its tags are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        if self.parts:
            text = BLANKS.sub(" ", "".join(self.parts)).strip()
            if text:
                path = tuple(name for _, names in self.open for name in names)
                self.blocks.append(Block(text, path, min(1.0, self.linked / len(text))))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in IN_HEAD:
            # In a title, inline tags are taken as part of its text.
            self.leave({"head"} if tag in INLINE or tag in VOID else {"head", "title"})
        if tag in VOID:
            return
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            return
        self.end_block()
        self.leave({"p"} if tag not in CLOSES else {"p"} | CLOSES[tag])
        names = ["h" if tag in HEADINGS else tag]
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                names += NAMES.findall(value.lower())
        self.open.append((tag, tuple(names)))
        self.hidden += tag in HIDDEN

    def leave(self, tags: set[str]) -> None:
        """Close what is open up to the innermost element if it is one of ``tags``."""
        while self.open and self.open[-1][0] in tags:
            self.hidden -= self.open.pop()[0] in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        if any(name == tag for name, _ in self.open):
            while self.open:
                name, _ = self.open.pop()
                self.hidden -= name in HIDDEN
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self.leave({"head"})
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


BUCKETS = 2048  # hashed names of tags, then hashed words
TAG_BUCKETS = 512
WORD_WEIGHT = 0.25  # words count for less than the path, or a page of unusual words would outweigh its tags
WIDTH = 16
HIDDEN_UNITS = 12
TRAIN_PAGES = 150  # pages sampled for training
TRAIN_CHARS = 20_000  # characters of block text taken from each of them
TRAIN_LAYOUTS = 500  # training pages made from them
PASSES = 3
BLOCKS_TOGETHER = 5000  # blocks of several pages labelled at a time


@lru_cache(maxsize=200_000)
def bucket_of(word: str) -> int:
    return TAG_BUCKETS + zlib.crc32(b"word " + word.encode("utf-8", "replace")) % (BUCKETS - TAG_BUCKETS)


@lru_cache(maxsize=20_000)
def buckets_of_path(path: tuple[str, ...]) -> list[int]:
    return [zlib.crc32(b"tag " + name.encode("utf-8", "replace")) % TAG_BUCKETS for name in dict.fromkeys(path)]


def features(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of a page: (block of each, bucket of each, weight of each) and numbers per block."""
    bucket, sizes, numbers = [], [], []
    for i, block in enumerate(blocks):
        tags = buckets_of_path(block.path)
        words = dict.fromkeys(block.text.lower().split())
        bucket += tags
        bucket += map(bucket_of, words)
        sizes += (len(tags), len(words))
        numbers.append((math.log1p(len(block.text)) / 5, block.linked, block.text[-1:] in ".!?\"", i == 0))
    count = np.array(sizes, int)
    owner = np.repeat(np.arange(len(count)) // 2, count)
    shares = np.maximum(count, 1) ** -0.5
    shares[1::2] *= WORD_WEIGHT
    weight = np.repeat(shares, count).astype(np.float32)
    return owner, np.array(bucket, int), weight, np.array(numbers, np.float32).reshape(-1, 4)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM over the blocks of one page; probability that each is article text."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 3) -> None:
        if weights is None:
            draw = np.random.default_rng(seed)
            scaled = lambda *shape: (draw.normal(size=shape) * shape[-2] ** -0.5 if len(shape) > 1 else np.zeros(shape)).astype(np.float32)
            inputs = WIDTH + 4
            weights = {"hash": (draw.normal(size=(BUCKETS, WIDTH)) * 0.1).astype(np.float32), "out": scaled(2 * HIDDEN_UNITS + inputs, 1), "bias": scaled(1)}
            weights["hash"][TAG_BUCKETS:] = 0  # words that training never meets say nothing
            for side in ("forth", "back"):
                weights[side] = scaled(inputs + HIDDEN_UNITS, 4 * HIDDEN_UNITS)
                weights[side + " bias"] = np.repeat([0, 1, 0, 0], HIDDEN_UNITS).astype(np.float32)
        self.weights = weights

    def _inputs(self, page) -> np.ndarray:
        owner, bucket, weight, numbers = page
        # Every block has a word, so each owner's features lie in a row.
        hashed = np.add.reduceat(self.weights["hash"][bucket] * weight[:, None], np.searchsorted(owner, np.arange(len(numbers))))
        return np.concatenate((hashed, numbers), axis=1)

    def _read(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        u, w, b = HIDDEN_UNITS, self.weights[side], self.weights[side + " bias"]
        h, c, out, steps = np.zeros(u, np.float32), np.zeros(u, np.float32), np.zeros((len(x), u), np.float32), []
        given = x @ w[:x.shape[1]] + b
        for t in range(len(x)):
            z = given[t] + h @ w[x.shape[1]:]
            gates, new = sigmoid(z[:3 * u]), np.tanh(z[3 * u:])
            i, f, o = gates[:u], gates[u:2 * u], gates[2 * u:]
            before, last = c, h
            c = f * c + i * new
            h = o * np.tanh(c)
            out[t] = h
            steps.append((i, f, o, new, before, c, last))
        return out, steps

    def _learn_side(self, side: str, x: np.ndarray, steps: list, grad: np.ndarray, grads: dict) -> np.ndarray:
        u, n, w = HIDDEN_UNITS, x.shape[1], self.weights[side]
        dz, dh, dc = np.zeros((len(x), 4 * u), np.float32), np.zeros(u, np.float32), np.zeros(u, np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, before, c, _ = steps[t]
            dh = dh + grad[t]
            squashed = np.tanh(c)
            dc = dc + dh * o * (1 - squashed ** 2)
            dz[t] = np.concatenate((dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)))
            dh, dc = dz[t] @ w[n:].T, dc * f
        grads[side] = np.concatenate((x.T @ dz, np.array([s[6] for s in steps]).T @ dz))
        grads[side + " bias"] = dz.sum(axis=0)
        return dz @ w[:n].T

    def _read_together(self, side: str, x: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What ``_read`` gives for many pages, one step of all of them at a time; the longest page comes first."""
        u, w = HIDDEN_UNITS, self.weights[side]
        given, onward = x @ w[:x.shape[1]] + self.weights[side + " bias"], w[x.shape[1]:]
        h, c, out = np.zeros((len(sizes), u), np.float32), np.zeros((len(sizes), u), np.float32), np.zeros((len(x), u), np.float32)
        for t in range(sizes[0]):
            n = np.searchsorted(-sizes, -t)  # pages with a block left
            at = first[:n] + (t if side == "forth" else sizes[:n] - 1 - t)
            z = given[at] + h[:n] @ onward
            gates, new = sigmoid(z[:, :3 * u]), np.tanh(z[:, 3 * u:])
            c = gates[:, u:2 * u] * c[:n] + gates[:, :u] * new
            h = gates[:, 2 * u:] * np.tanh(c)
            out[at] = h
        return out

    def probabilities(self, pages: list) -> list[np.ndarray]:
        """For every page, the probability of each of its blocks."""
        sizes = np.array([len(page[3]) for page in pages], int)
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] > 0]
        found = [np.zeros(0, np.float32)] * len(pages)
        if len(order):
            x = np.concatenate([self._inputs(pages[k]) for k in order])
            ends = np.cumsum(sizes[order])
            read = np.concatenate([self._read_together(side, x, ends - sizes[order], sizes[order]) for side in ("forth", "back")] + [x], axis=1)
            chances = sigmoid(read @ self.weights["out"] + self.weights["bias"])[:, 0]
            for k, page in zip(order, np.split(chances, ends[:-1])):
                found[k] = page
        return found

    def gradients(self, page, labels: np.ndarray) -> dict[str, np.ndarray]:
        x = self._inputs(page)
        forth, forth_steps = self._read("forth", x)
        back, back_steps = self._read("back", x[::-1])
        read = np.concatenate((forth, back[::-1], x), axis=1)
        error = (sigmoid(read @ self.weights["out"] + self.weights["bias"]) - labels[:, None]).astype(np.float32) / len(x) ** 0.5
        grads = {"out": read.T @ error, "bias": error.sum(axis=0)}
        down, u = error @ self.weights["out"].T, HIDDEN_UNITS
        dx = down[:, 2 * u:] + self._learn_side("forth", x, forth_steps, down[:, :u], grads)
        dx += self._learn_side("back", x[::-1], back_steps, down[::-1, u:2 * u], grads)[::-1]
        grads["hash"] = np.zeros_like(self.weights["hash"])
        np.add.at(grads["hash"], page[1], dx[page[0], :WIDTH] * page[2][:, None])
        return grads

    def train(self, pages: list, labels: list[np.ndarray], passes: int = PASSES, rate: float = 0.01, seed: int = 5) -> None:
        """Adam, one page at a time."""
        first, second, step, order = {}, {}, 0, random.Random(seed)
        for _ in range(passes):
            for k in order.sample(range(len(pages)), len(pages)):
                step += 1
                for name, g in self.gradients(pages[k], labels[k]).items():
                    first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                    second[name] = 0.99 * second.get(name, 0) + 0.01 * g * g
                    self.weights[name] -= rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)


# Containers of article text in common page designs.
ARTICLES = ["article", "main", "main article", "div content", "div post content", "div entry content", "div article body", "section story",
            "div main text", "article post", "div page content", "div container article", "section article", "div blog post", "td content"]
# Containers of everything else, by where they stand: before the article, inside it or next to it, after it.
BEFORE = ["nav", "header", "header nav", "div menu", "div nav bar", "ul menu", "div cookie notice", "div banner", "div ad", "div breadcrumbs",
          "form search", "div header top", "div notice", "div alert", "div advert", "div topbar", "div consent"]
INSIDE = ["aside", "div ad", "div advert", "div advertisement", "div sidebar", "aside sidebar", "div related", "div share social", "div promo",
          "form newsletter", "div sponsored", "div notice", "nav toc", "div widget", "figure ad", "div subscribe"]
AFTER = ["footer", "div footer", "div comments", "section comments", "div comment", "ol comment list", "aside", "div sidebar", "div related posts",
         "form comment", "footer site", "div copyright", "div disqus thread", "div ad", "nav pagination", "div cookie notice", "div legal", "div replies"]


def lay_out_page(texts: list[str], draw: random.Random) -> tuple[list[Block], np.ndarray]:
    """A training page with a random design around some texts, and its labels."""
    blocks, labels = [], []
    outer = draw.choice([[], ["div", "wrapper"], ["div", "container"], ["div", "page"], ["table", "tr"], ["div", "site", "main"]])

    def add(container: list[str], count: int, article: bool) -> None:
        kinds = ["p", "p", "p", "p", "h", "div", "li", "blockquote", "td"] if article else ["p", "li", "li", "div", "span", "h", "td", "label"]
        listed = draw.random() < 0.5
        for k in range(count):
            words = draw.choice(texts).split() or ["a"]
            long = article and draw.random() < 0.75
            size = draw.randint(12, 120) if long else draw.randint(1, 12) if article or draw.random() < 0.7 else draw.randint(12, 60)
            at = draw.randrange(len(words))
            inner = ["h"] if article and k == 0 else ["ul", "li"] if listed and not article else [draw.choice(kinds)]
            linked = draw.random() < (0.03 if article else 0.5)
            blocks.append(Block(" ".join(words[at:at + size]), ("html", "body", *outer, *container, *inner), float(linked)))
            labels.append(article)

    article = draw.choice(ARTICLES).split()
    for _ in range(draw.randint(0, 3)):
        add(draw.choice(BEFORE).split(), draw.randint(1, 7), False)
    for part in range(draw.randint(1, 3)):
        if part:
            near = draw.choice(INSIDE).split()
            add([*article, *near] if draw.random() < 0.6 else near, draw.randint(1, 3), False)
        add(article, draw.choice([1, 2, 4, 8, 12]), True)
    for _ in range(draw.randint(0, 3)):
        near = draw.choice(AFTER).split()
        add([*article, *near] if draw.random() < 0.2 else near, draw.randint(1, 5), False)
    return blocks, np.array(labels, np.float32)


def train_labeller(texts: list[str], layouts: int = TRAIN_LAYOUTS, seed: int = 1) -> Labeller:
    draw, labeller = random.Random(seed), Labeller()
    made = [lay_out_page(texts or ["text"], draw) for _ in range(layouts)]
    labeller.train([features(blocks) for blocks, _ in made], [labels for _, labels in made])
    return labeller


def main_texts(pages: Iterable[str | None], labeller: Labeller) -> Iterator[str]:
    """The article text of every page; pages are labelled together until they hold ``BLOCKS_TOGETHER`` blocks."""
    def label() -> Iterator[str]:
        for blocks, chances in zip(waiting, labeller.probabilities([features(blocks) for blocks in waiting])):
            yield "\n\n".join(block.text for block, chance in zip(blocks, chances) if chance > 0.5)

    waiting, held = [], 0
    for html in pages:
        waiting.append(read_blocks(html))
        held += len(waiting[-1])
        if held > BLOCKS_TOGETHER:
            yield from label()
            waiting, held = [], 0
    yield from label()


def sample_blocks(html: str | None, most: int) -> list[str]:
    """Texts of a page's blocks, ``most`` characters in all; where there are more, a hash of their text draws the blocks."""
    taken = []
    for text in sorted((block.text for block in read_blocks(html)), key=lambda text: zlib.crc32(text.encode("utf-8", "replace"))):
        if most <= 0:
            break
        taken.append(text[:most])
        most -= len(text)
    return taken


def extract_main_text(pages: DataFrame, train_pages: int = TRAIN_PAGES, train_chars: int = TRAIN_CHARS) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``; a null page has an empty text.

    Texts for training come from the ``train_pages`` pages whose ids have the
    least hashes. These pages are read whole, and each gives up to
    ``train_chars`` characters of the text in its blocks. Repeated rows and
    repeated ids each give a row, an empty table none; other columns of
    ``pages`` are ignored, whatever their names.
    """
    def read_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sample_blocks(html.as_py(), train_chars) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.list_(pa.string()))], names=["texts"])

    drawn = [r.page_id for r in pages.select("page_id").dropna().orderBy(F.xxhash64("page_id"), "page_id").limit(train_pages).collect()]
    sampled = pages.where(F.col("page_id").isin(drawn)).select("html").mapInArrow(read_sample, "texts array<string>")
    texts = sorted(text for row in (sampled.limit(2 * train_pages).collect() if drawn else []) for text in row.texts)
    weights = pages.sparkSession.sparkContext.broadcast(train_labeller(texts).weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(weights.value)
        for batch in batches:
            texts = list(main_texts((html.as_py() for html in batch.column("html")), labeller))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
