"""Main text of web pages: a bidirectional LSTM labels every block of a page as article or not.

The network reads, per block, hashed words of its tag path and of its text, and what stands before and after it. It is
trained on pages whose markup names the role of a block outright (`article`, `nav`, `footer`, class `ad` and the like).
In a quarter of them these names are hidden from it, so that it also learns to tell blocks by wording, kind and context.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SILENT = {"head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea"}
#: What may stand in a head, without and with content. Anything else ends it, as browsers do, since `</head>` and `<body>` may be left out.
_HEAD_MARKS = {"base", "basefont", "bgsound", "head", "html", "link", "meta"}
_HEAD_PARTS = {"noframes", "noscript", "script", "style", "template", "title"}
_SECTIONS = {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "section", "table", "ul", "ol", "dl", "figure", "blockquote"}
_BLOCKS = _SECTIONS | {"address", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "p", "pre", "td", "th", "tr", "button", "title"}
_OTHER_ROLES = set("ad ads advert advertisement aside banner button comment comments cookie footer form header menu nav navigation newsletter notice promo related share sidebar sponsored subscribe".split())
_ARTICLE_ROLES = {"article", "main"}
_PATH_SIZE, _WORD_SIZE, _HIDDEN = 96, 16, 12
_NAME = re.compile(r"[a-z]+")

Block = tuple[tuple[str, ...], str]


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with the tags, classes and ids around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.leaf, self.silent, self.head_part, self.parts = "", "", "", []
        self.inside: list[str] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip marks such as `<![endif]>` up to the next `>`; they hold no text."""
        stop = self.rawdata.find(">", i)
        return stop + 1 if stop >= 0 else len(self.rawdata)

    def flush(self) -> None:
        """End the current block."""
        if text := " ".join("".join(self.parts).split()):
            names = dict.fromkeys(name for _, around in self.open for name in around)
            self.blocks.append(((*names, self.leaf), text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == "head" and not self.head_part:
            if tag in _HEAD_PARTS:
                self.head_part = tag
            elif tag not in _HEAD_MARKS:
                self.silent = ""
        if self.silent == "svg" and tag in _BLOCKS - {"title"}:
            self.silent = ""
        if self.silent and tag != "body":
            if tag == self.silent or tag in _SECTIONS:
                self.inside.append(tag)
            return
        self.head_part, self.inside = "", []
        if tag in _SILENT:
            self.silent = tag
            return
        self.silent = ""
        if tag == "br":
            self.parts.append(" ")
        if tag in _BLOCKS:
            self.flush()
            self.leaf = tag
        if tag in _SECTIONS:
            named = _NAME.findall(" ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower())
            self.open.append((tag, (tag, *(f".{name}" for name in named))))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.inside:
            while self.inside.pop() != tag:
                pass
            return
        if self.silent and self.silent != "head" and tag in _SECTIONS and any(tag == name for name, _ in self.open):
            # The section around a silent element ends, so the element was never closed.
            self.silent, self.inside = "", []
        if self.silent:
            if tag == self.silent:
                self.silent, self.inside = "", []
            self.head_part = "" if tag == self.head_part else self.head_part
            return
        if tag in _BLOCKS:
            self.flush()
            self.leaf = ""
        if tag in _SECTIONS:
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] == tag:
                    del self.open[place:]
                    break

    def handle_data(self, data: str) -> None:
        if self.silent == "head" and not self.head_part and data.strip():
            self.silent = ""
        if not self.silent:
            self.parts.append(data)


def blocks(html: str | None) -> list[Block]:
    """Tag path and text of every text block, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def role(path: tuple[str, ...]) -> int:
    """1 for article text, 0 for other text, -1 where the markup doesn't say."""
    if any(name.lstrip(".") in _OTHER_ROLES for name in path):
        return 0
    return 1 if any(name.lstrip(".") in _ARTICLE_ROLES for name in path) else -1


def hidden_names(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """The page as written by someone who builds it from plain `div`s, with or without class names of their own."""
    own: dict[str, tuple[str, ...]] = {}
    classes = rng.random() < 0.5

    def plain(name: str) -> tuple[str, ...]:
        if name.lstrip(".") not in _OTHER_ROLES | _ARTICLE_ROLES:
            return (name,)
        if name not in own:
            own[name] = ("div", f".{rng.integers(1 << 30)}") if classes else ("div",)
        return own[name]

    return [(tuple(dict.fromkeys(new for name in path for new in plain(name))), text) for path, text in page]


def features(page: list[Block]) -> np.ndarray:
    """Per block: its hashed tag path, hashed words (scaled to length one) and length."""
    rows = np.zeros((len(page), _PATH_SIZE + _WORD_SIZE + 2))
    places, sizes = [], []
    for row, (path, text) in zip(rows, page, strict=True):
        row[[zlib.crc32(name.encode()) % _PATH_SIZE for name in path]] = 1
        words = text.lower().encode("utf-8", "replace").split()
        places += [zlib.crc32(word) % _WORD_SIZE for word in words]
        sizes.append(len(words))
    slots = np.repeat(np.arange(len(page)) * _WORD_SIZE, sizes) + np.array(places, dtype=np.int64)
    counts = np.bincount(slots, minlength=len(page) * _WORD_SIZE).reshape(len(page), _WORD_SIZE)
    rows[:, _PATH_SIZE:-2] = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    rows[:, -2], rows[:, -1] = np.log1p(sizes) / 5, 1
    return rows


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (steps, pages, features), and the places that turn the order of each page's own steps."""
    lengths = np.array([len(page) for page in pages])
    x = np.zeros((lengths.max(), len(pages), _PATH_SIZE + _WORD_SIZE + 2))
    for k, page in enumerate(pages):
        x[: len(page), k] = page
    steps = np.arange(len(x))[:, None]
    return x, np.where(steps < lengths, lengths - 1 - steps, steps)[:, :, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, weights: np.ndarray, steps: list | None = None) -> np.ndarray:
    """Hidden states of one direction for (steps, pages, features); what training needs of each step is added to `steps`."""
    hidden = cell = np.zeros((x.shape[1], _HIDDEN))
    states = np.empty((*x.shape[:2], _HIDDEN))
    given = x @ weights[:-_HIDDEN]
    for place, now in enumerate(given):
        gates = now + hidden @ weights[-_HIDDEN:]
        keep, take, show = np.split(_sigmoid(gates[:, : 3 * _HIDDEN]), 3, axis=1)
        new, old, before = np.tanh(gates[:, 3 * _HIDDEN :]), cell, hidden
        cell = keep * old + take * new
        states[place] = hidden = show * np.tanh(cell)
        if steps is not None:
            steps.append((np.hstack([x[place], before]), keep, take, show, new, old, cell))
    return states


def _backward(slopes: np.ndarray, steps: list, weights: np.ndarray) -> np.ndarray:
    """Gradient of the weights from the gradient of the hidden states."""
    total = np.zeros_like(weights)
    from_hidden = from_cell = np.zeros(slopes.shape[1:])
    for slope, (given, keep, take, show, new, old, cell) in zip(slopes[::-1], steps[::-1], strict=True):
        slope, bent = slope + from_hidden, np.tanh(cell)
        cell_slope = from_cell + slope * show * (1 - bent**2)
        gates = [cell_slope * old * keep * (1 - keep), cell_slope * new * take * (1 - take), slope * bent * show * (1 - show), cell_slope * take * (1 - new**2)]
        gates = np.hstack(gates)
        total += given.T @ gates
        from_hidden, from_cell = (gates @ weights.T)[:, -_HIDDEN:], cell_slope * keep
    return total


class BlockLabeller:
    """The trained network."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        size = _PATH_SIZE + _WORD_SIZE + 2
        self.weights = [rng.normal(0, 0.15, (size + _HIDDEN, 4 * _HIDDEN)) for _ in range(2)]
        self.weights.append(rng.normal(0, 0.15, 2 * _HIDDEN + size))

    def _run(self, x: np.ndarray, turned: np.ndarray, ahead: list | None = None, back: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each block to be article text, and what the last layer reads; training passes lists for the steps."""
        after = _forward(np.take_along_axis(x, turned, axis=0), self.weights[1], back)
        joined = np.concatenate([_forward(x, self.weights[0], ahead), np.take_along_axis(after, turned, axis=0), x], axis=2)
        return _sigmoid(joined @ self.weights[2]), joined

    def fit(self, pages: list[list[Block]], steps: int = 100, rate: float = 0.03) -> BlockLabeller:
        """Train on blocks whose markup names their role; the others are read as context only.

        Every fourth page is read with these names hidden.
        """
        rng = np.random.default_rng(len(pages))
        roles = [[role(path) for path, _ in page] for page in pages]
        if not any(known >= 0 for page in roles for known in page):
            return self
        x, turned = _padded([features(hidden_names(page, rng) if k % 4 == 3 else page) for k, page in enumerate(pages)])
        y = np.full(x.shape[:2], -1)
        for k, page in enumerate(roles):
            y[: len(page), k] = page
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            kept = [], []
            chance, joined = self._run(x, turned, *kept)
            error = np.where(y >= 0, chance - y, 0) / (y >= 0).sum()
            inner = error[:, :, None] * self.weights[2][: 2 * _HIDDEN]
            slopes = [
                _backward(inner[:, :, :_HIDDEN], kept[0], self.weights[0]),
                _backward(np.take_along_axis(inner[:, :, _HIDDEN:], turned, axis=0), kept[1], self.weights[1]),
                np.einsum("tp,tpf->f", error, joined),
            ]
            for weight, slope, moment in zip(self.weights, slopes, moments, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                weight -= rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
        return self

    def text(self, pages: list[list[Block]]) -> list[str]:
        """The article text of each page, one line per block."""
        texts = [""] * len(pages)
        alike: dict[int, list[int]] = {}
        for k, page in enumerate(pages):
            if page:
                # Pages whose lengths differ by less than a quarter are read side by side.
                alike.setdefault(int(np.log(len(page)) / np.log(1.25)), []).append(k)
        for places in alike.values():
            chance, _ = self._run(*_padded([features(pages[k]) for k in places]))
            for column, k in enumerate(places):
                texts[k] = "\n".join(text for (_, text), p in zip(pages[k], chance[:, column], strict=False) if p >= 0.5)
        return texts


def train(pages: DataFrame, max_pages: int = 120, max_blocks: int = 200, max_chars: int = 100_000) -> BlockLabeller:
    """Fit on at most `max_pages` pages of up to `max_chars` characters, and the first `max_blocks` blocks of each.

    The pages are chosen by a hash of id and URL, so only hashes are sorted and only the chosen pages are fetched.
    """
    mark = F.xxhash64("page_id", "url")
    chosen = [row["mark"] for row in pages.select(mark.alias("mark")).distinct().orderBy("mark").limit(max_pages).collect()]
    usable = pages.where(mark.isin(chosen) & (F.length("html") <= max_chars)).select("html").limit(max_pages)
    return BlockLabeller().fit([blocks(html)[:max_blocks] for html in sorted(row["html"] for row in usable.collect())])


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Per page: page_id, url, text and n_chars (code points).

    Null, empty and text-free pages have an empty text. Every block of a page is read and labelled, however long the
    page is and however broken its markup. Repeated rows each get a row, an empty table gives an empty result; other
    columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                texts = labeller.text([blocks(html) for html in part["html"]])
                yield pd.DataFrame({"page_id": part["page_id"].astype("Int64"), "url": part["url"], "text": texts, "n_chars": [len(text) for text in texts]})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(read, "page_id long, url string, text string, n_chars long")
