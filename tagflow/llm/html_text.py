"""Main text of web pages by a recurrent labeller of text blocks.

A page is cut into blocks: runs of text between block-level tags. Each block is a vector
of its hashed tag path (tags, classes and ids it stands in), its hashed words, and its
length, link share and place. A bidirectional LSTM in numpy reads the blocks of a page in
order, so each is judged in the light of the whole page, and keeps those of the article.

It learns from pages that mark their parts themselves: text in ``article`` or ``main``
outside of menus, notices, forms, comments and the like is wanted. Training pages are also
varied, with the article's tag taken away or page furniture moved into it, so that no
single tag decides. If no page marks its article, all text outside of such furniture is
taken for wanted.

Defined cases: a null or empty page has no text; a tag cut off at the end is dropped;
unclosed tags end with what they stand in, and an unclosed drawing or list of options hides
only its tag; character references are decoded once; repeated rows have the same text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import sampled, unused, widened

INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of the page. The first kind lasts to the page's end if it isn't closed.
RAW = frozenset("script style title noscript iframe textarea".split())
HIDING = frozenset("template svg object select".split())
FURNITURE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb button comment comments cookie cookies dialog disclaimer discussion"
    " footer form header menu nav navbar navigation newsletter notice notices popup promo promoted related replies reply respond"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(["article", "main"])
PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
#: Bounds of the training sample: pages, and characters of a page.
PAGES, PAGE_CHARS = 400, 50_000
ROUNDS, BATCH, RATE = 12, 16, 0.01

# A comment, a tag with its attributes (a quoted value may hold ">"), other markup, or text.
_PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<""",
    re.IGNORECASE | re.DOTALL,
)
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE) for tag in RAW | HIDING}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)


class Block(NamedTuple):
    """Text with the names (tags, classes, ids) it stands in, and the share of it in links."""

    text: str
    path: tuple[str, ...]
    links: float


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page, in order."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                names = tuple(dict.fromkeys(n for tag, own in stack if tag not in INLINE for n in own))
                blocks.append(Block(text, names, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    page, at, unclosed = page or "", 0, set()
    while piece := _PIECE.match(page, at):
        at, tag = piece.end(), piece[2]
        if tag is None:
            if piece[0] == "<" or piece[0][0] != "<":
                parts.append(piece[0])
                if any(t == "a" for t, _ in stack):
                    linked += len(piece[0])
            continue
        tag = tag.lower()
        if tag in _ENDS and not piece[1]:
            close()
            if not piece[3].endswith("/") and tag not in unclosed:
                if end := _ENDS[tag].search(page, at):
                    at = end.end()
                elif tag in RAW:
                    break
                else:
                    unclosed.add(tag)
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if piece[1]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and tag != "head" and not piece[3].endswith("/"):
            if tag in ("p", "li", "td", "tr") and any(t == tag for t, _ in stack[-3:]):
                while stack.pop()[0] != tag:
                    pass
            found = (n for m in _NAMES.finditer(piece[3]) for n in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if n)
            stack.append((tag, (tag, *found)))
    close()
    return blocks


def is_article(path: tuple[str, ...]) -> bool:
    """What a page's own marks say of a block."""
    return not ARTICLE.isdisjoint(path) and FURNITURE.isdisjoint(path)


def _slot(name: str, size: int) -> int:
    return xxhash.xxh32_intdigest(name.encode("utf-8", "replace"), 11) % size


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """A row for each block."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 4), np.float32)
    for i, (row, block) in enumerate(zip(out, blocks)):
        for name in block.path:
            row[_slot(name, PATH_SIZE)] = 1
        words = block.text.lower().split()
        np.add.at(row, [PATH_SIZE + _slot(w, WORD_SIZE) for w in words], 1 / (len(words) + 5))
        row[-4:] = np.log1p(len(words)) / 5, block.links, i / len(blocks), 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction of the network. Steps of a page that are over are held still by the mask."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights  # (inputs + HIDDEN, 4 * HIDDEN)

    def forward(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        steps, pages, inputs = x.shape
        drive = x @ self.weights[:inputs]
        self.trace = []
        h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        out = np.zeros((steps, pages, HIDDEN), np.float32)
        for t in range(steps):
            gates = drive[t] + h @ self.weights[inputs:]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            self.trace.append((h, c, i, f, o, g, squashed))
            h, c = m * o * squashed + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out

    def backward(self, x: np.ndarray, mask: np.ndarray, d_out: np.ndarray) -> np.ndarray:
        """The gradient of the weights."""
        inputs, gradient = x.shape[2], np.zeros_like(self.weights)
        dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t in reversed(range(len(x))):
            h, c, i, f, o, g, squashed = self.trace[t]
            dh = dh + d_out[t]
            m = mask[t][:, None]
            own = dh * m
            d_new = own * o * (1 - squashed**2) + dc * m
            gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), own * squashed * o * (1 - o), d_new * i * (1 - g**2)], 1)
            gradient[:inputs] += x[t].T @ gates
            gradient[inputs:] += h.T @ gates
            dh = gates @ self.weights[inputs:].T + dh * (1 - m)
            dc = d_new * f + dc * (1 - m)
        return gradient


class BlockLabeller:
    """Both directions and the layer that joins them."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.weights = weights

    @staticmethod
    def new(seed: int = 1) -> BlockLabeller:
        random, inputs = np.random.Generator(np.random.PCG64(seed)), PATH_SIZE + WORD_SIZE + 4
        size = (inputs + HIDDEN, 4 * HIDDEN)
        return BlockLabeller([random.normal(0, 0.1, s).astype(np.float32) for s in (size, size, (2 * HIDDEN + 1,))])

    def _run(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, Lstm, Lstm, np.ndarray]:
        ahead, back = Lstm(self.weights[0]), Lstm(self.weights[1])
        joined = np.concatenate([ahead.forward(x, mask), back.forward(x[::-1], mask[::-1])[::-1], np.ones((*mask.shape, 1), np.float32)], 2)
        return _sigmoid(joined @ self.weights[2]), ahead, back, joined

    def label(self, pages: list[np.ndarray], at_once: int = 128) -> list[np.ndarray]:
        """The chance of being article text, for each block of each page."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, min(at_once, 20_000 // longest)) :]
            del order[-len(some) :]
            chance = self._run(*_padded([pages[i] for i in some]))[0]
            for k, i in enumerate(some):
                out[i] = chance[: len(pages[i]), k]
        return out

    def learn(self, pages: list[np.ndarray], wanted: list[np.ndarray], rounds: int = ROUNDS) -> None:
        """Adam on batches of pages of similar length."""
        random, step = np.random.Generator(np.random.PCG64(2)), 0
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [order[i : i + BATCH] for i in range(0, len(order), BATCH)]
        for _ in range(rounds):
            for k in random.permutation(len(batches)):
                x, mask = _padded([pages[i] for i in batches[k]])
                truth, _ = _padded([wanted[i][:, None] for i in batches[k]])
                chance, ahead, back, joined = self._run(x, mask)
                error = (chance - truth[:, :, 0]) * mask / mask.sum()
                d_joined = error[:, :, None] * self.weights[2][:-1]
                gradients = [
                    ahead.backward(x, mask, d_joined[:, :, :HIDDEN]),
                    back.backward(x[::-1], mask[::-1], d_joined[::-1, :, HIDDEN:]),
                    np.einsum("tp,tph->h", error, joined),
                ]
                step += 1
                for w, g, m in zip(self.weights, gradients, moments):
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.001 * (g**2 - m[1])
                    w -= RATE * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (step, page, input), and a mask of the steps that each has."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def _varied(blocks: list[Block], marked_pages: bool, random: np.random.Generator) -> list[tuple[Block, bool]]:
    """A page's blocks with what they are, rearranged as other sites might have them."""
    marked = [(b, is_article(b.path) if marked_pages else FURNITURE.isdisjoint(b.path)) for b in blocks]
    names = sorted(FURNITURE)
    if random.random() < 0.5:  # the article in a plain division
        new = ("div", ["content", "post", "entry", "text", "story", "body"][random.integers(6)])
        marked = [(b._replace(path=tuple(dict.fromkeys(x for n in b.path for x in (new if n in ARTICLE else (n,))))), w) for b, w in marked]
    wanted = [i for i, (_, w) in enumerate(marked) if w]
    if wanted and random.random() < 0.7:  # furniture inside or after the article, worded like it
        at = int(random.choice(wanted)) + 1
        within = marked[wanted[0]][0].path[:3] if random.random() < 0.7 else ("html", "body")
        name = names[random.integers(len(names))]
        path = tuple(dict.fromkeys([*within, *(() if random.random() < 0.5 else ("div",)), name, "p"]))
        some = [marked[int(random.integers(len(marked)))][0]._replace(path=path) for _ in range(random.integers(1, 5))]
        marked[at:at] = [(b, False) for b in some]
    return marked


def learn_labeller(pages: DataFrame, html_col: str = "html") -> BlockLabeller:
    """A labeller from a bounded sample of pages that mark their article, or of any pages if none does."""
    short = pages.select(F.col(html_col).alias("html")).filter(F.length("html") <= PAGE_CHARS)
    rows = sampled(short.filter(F.lower("html").rlike("<(article|main)")), PAGES, 3, "html").collect()
    marked_pages = bool(rows)
    rows = rows or sampled(short, PAGES, 3, "html").collect()
    random, labeller = np.random.Generator(np.random.PCG64(4)), BlockLabeller.new()
    found = [_varied(blocks, marked_pages, random) for r in rows for blocks in [page_blocks(r["html"])] * 3 if blocks]
    if found:
        labeller.learn([block_vectors([b for b, _ in page]) for page in found], [np.array([w for _, w in page], np.float32) for page in found])
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html") -> DataFrame:
    """The pages with column ``main_text`` (``main_text_`` if taken) added: the article's blocks, one to a line."""
    name = unused(pages, "main_text")
    weights = labeller.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BlockLabeller(weights)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                blocks = [page_blocks(x.as_py()) for x in batch.column(batch.schema.names.index(html_col))]
                chances = own.label([block_vectors(b) for b in blocks])
                texts = ["\n".join(b.text for b, c in zip(page, chance) if c >= 0.5) for page, chance in zip(blocks, chances)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, name])

    return pages.mapInArrow(run, widened(pages, **{name: "string"}))
