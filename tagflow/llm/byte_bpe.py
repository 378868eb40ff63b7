"""Byte-level BPE token ids of texts, and texts from token ids.

A split pattern cuts each text into pre-tokens, which are encoded one by one. Two tiers
look them up. A minimal perfect hash over the vocabulary finds all pre-tokens that are
tokens themselves, for a whole slice of texts at once; their bytes are compared, so a hit
is exact. The others are merged from single bytes: neighbours in a linked list, with a heap
that yields the pair of the lowest rank, the leftmost first.

The vocabulary is a rank file with one base64 token and its rank a line. It must hold all
single bytes. Its arrays, a few MB for 50,000 tokens, travel with the tasks' code. Rows are
independent: no shuffle, and a task works on a slice of texts at a time, or on one text if
that is longer.

Defined cases: null and empty texts have no ids, and missing ids decode to no bytes; repeated
rows are encoded each; columns of any name are kept.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .shared import unused, widened
from .textbytes import Texts, mix, range_hashes, running_sums, slices

# English contractions; then letters, numbers or symbols after at most one space; then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters and numbers that Unicode has added after version 16. Token vocabularies are used
# with splitters of version 16, to which these are symbols.
LETTERS_SINCE_16 = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 "
    "1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E "
    "2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
NUMBERS_SINCE_16 = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
SYMBOL = "\N{SECTION SIGN}"

REMEMBERED = 1 << 19  # merged pre-tokens that a task keeps at a time


def _characters(ranges: str) -> str:
    ends = (part.split("-") for part in ranges.split())
    return "".join("-".join(chr(int(end, 16)) for end in part) for part in ends)


NEWER = re.compile(f"[{_characters(LETTERS_SINCE_16)}{_characters(NUMBERS_SINCE_16)}]")
# A quicker search: those of the basic plane, and all characters beyond it.
MAYBE_NEWER = re.compile("[{}\U00010000-\U0010FFFF]".format(_characters(" ".join(r for r in LETTERS_SINCE_16.split() if len(r.split("-")[0]) == 4))))


def split_text(text: str, split: regex.Pattern) -> list[str]:
    """The pre-tokens of a text; newer letters and numbers show as ``SYMBOL``."""
    return split.findall(NEWER.sub(SYMBOL, text) if MAYBE_NEWER.search(text) else text)


class Vocabulary(NamedTuple):
    """Tokens in the order of their perfect hash.

    Token i has the bytes ``data[starts[i]:starts[i + 1]]`` and the id ``ids[i]``. ``levels``
    are the hash's bit arrays, each with the number of bits set before each place.
    """

    data: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    def tokens(self) -> list[bytes]:
        body = self.data.tobytes()
        return [body[a:b] for a, b in zip(self.starts[:-1].tolist(), self.starts[1:].tolist())]


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bit arrays that give n different hashes the numbers 0 to n - 1.

    On each level a hash takes its place if no other one wants it; the rest go on to the
    next level. A hash's number is that of its set bit among all.
    """
    if len(np.unique(hashes)) < len(hashes):
        raise ValueError("Two tokens are the same or have the same hash")
    levels, before = [], 0
    while len(hashes):
        size = 2 * len(hashes)
        place = _place(hashes, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append((alone, before + np.cumsum(alone) - alone))
        before += int(alone.sum())
        hashes = hashes[~alone[place]]
    return levels


def look_up(levels: list[tuple[np.ndarray, np.ndarray]], hashes: np.ndarray) -> np.ndarray:
    """The numbers of hashes; one that was not given a number gets any number, or -1."""
    found = np.full(len(hashes), -1, np.int64)
    left = np.arange(len(hashes))
    for level, (taken, number) in enumerate(levels):
        place = _place(hashes[left], level, len(taken))
        here = taken[place]
        found[left[here]] = number[place[here]]
        left = left[~here]
    return found


def _joined(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.zeros(len(tokens) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)), out=starts[1:])
    return np.frombuffer(b"".join(tokens), np.uint8), starts


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file on the driver."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return vocabulary(ranks)


def vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """A vocabulary from each token's rank, which is also its id."""
    tokens = list(ranks)
    data, starts = _joined(tokens)
    hashes = range_hashes(running_sums(data), starts[:-1], starts[1:])
    levels = perfect_hash(hashes)
    order = np.argsort(look_up(levels, hashes))
    data, starts = _joined([tokens[i] for i in order])
    return Vocabulary(data, starts, np.array(list(ranks.values()), np.uint32)[order], levels)


def _copied(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all elements of ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def whole_tokens(words: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The token that each byte range is, or -1 if it is none."""
    token = look_up(words.levels, range_hashes(running_sums(data), starts, ends))
    sizes = ends - starts
    token[(token >= 0) & (np.diff(words.starts)[token] != sizes)] = -1
    likely = np.flatnonzero(token >= 0)
    own = _copied(starts[likely], sizes[likely])
    known = _copied(words.starts[token[likely]], sizes[likely])
    differs = np.flatnonzero(data[own] != words.data[known])
    token[likely[np.searchsorted(np.cumsum(sizes[likely]), differs, "right")]] = -1
    return token


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge a word's bytes into tokens: the pair of the lowest rank first, the leftmost of equal ones.

    ``after[i]`` is where the part that begins at i ends and the next one begins, or -1 if none
    begins there. The heap holds pairs by rank; one whose parts have changed since is passed over.
    """
    n = len(word)
    rank_of = ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = after[start]
        if middle < 0 or middle >= end or after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, -1, start
        left = before[start]
        if left >= 0 and (rank := rank_of(word[left:end])) is not None:
            heapq.heappush(pairs, (rank, left, end))
        if end < n and (rank := rank_of(word[start : after[end]])) is not None:
            heapq.heappush(pairs, (rank, start, after[end]))
    found, start = [], 0
    while start < n:
        found.append(ranks[word[start : after[start]]])
        start = after[start]
    return found


class _Merged(dict):
    """Token ids of the pre-tokens merged last."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: bytes) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = merge_bytes(word, self.ranks)
        return found


def encode_slice(texts: Texts, strings: list[str | None], words: Vocabulary, split: regex.Pattern, merged: _Merged) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a slice's rows, one after the other, and where each row's ids begin."""
    pieces = [split_text(text, split) if text else [] for text in strings]
    row_at = np.zeros(len(pieces) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)), out=row_at[1:])
    lengths = np.fromiter(map(len, chain.from_iterable(pieces)), np.int64, int(row_at[-1]))
    characters = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    ends = characters[np.cumsum(lengths)]
    starts = np.append(0, ends[:-1])[: len(ends)]
    token = whole_tokens(words, texts.data, starts, ends)
    rest = np.flatnonzero(token < 0)
    body = texts.data.tobytes()
    parts = [merged[body[a:b]] for a, b in zip(starts[rest].tolist(), ends[rest].tolist())]
    counts = np.ones(len(token), np.int64)
    counts[rest] = np.fromiter(map(len, parts), np.int64, len(parts))
    found = np.repeat(words.ids[token], counts)
    found[np.repeat(token < 0, counts)] = np.fromiter(chain.from_iterable(parts), np.uint32, int(counts[rest].sum()))
    return found, np.append(0, np.cumsum(counts))[row_at]


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def encode(docs: DataFrame, words: Vocabulary, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT) -> DataFrame:
    """``docs`` with the token ids of each text, packed as little-endian unsigned 32-bit integers.

    Columns keep their names; the new one gets underscores added if its name is taken.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        merged = _Merged(dict(zip(words.tokens(), words.ids.tolist())))
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            for texts in slices(column):
                rows = batch.slice(texts.first, len(texts.offsets) - 1)
                strings = column.slice(texts.first, len(rows)).to_pylist()
                ids, offsets = encode_slice(texts, strings, words, split, merged)
                packed = _binary(ids.astype("<u4"), offsets * 4)
                yield pa.RecordBatch.from_arrays([*rows.columns, packed], names=[*batch.schema.names, name])

    name = unused(docs, ids_col)
    return docs.mapInArrow(encoded, widened(docs, **{name: "binary"}))


def decode(encoded: DataFrame, words: Vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's packed token ids stand for; unknown ids stand for none."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = np.full(int(words.ids.max()) + 2, len(words.ids), np.int64)
        token[words.ids] = np.arange(len(words.ids))
        sizes = np.append(np.diff(words.starts), 0)
        for batch in batches:
            for packed in slices(batch.column(batch.schema.get_field_index(ids_col))):
                rows = batch.slice(packed.first, len(packed.offsets) - 1)
                ids = np.frombuffer(packed.data.tobytes(), "<u4")
                tokens = token[np.minimum(ids, len(token) - 1)]
                body = words.data[_copied(words.starts[tokens], sizes[tokens])]
                offsets = np.append(0, np.cumsum(sizes[tokens]))[packed.offsets // 4]
                yield pa.RecordBatch.from_arrays([*rows.columns, _binary(body, offsets)], names=[*batch.schema.names, name])

    name = unused(encoded, bytes_col)
    return encoded.mapInArrow(decoded, widened(encoded, **{name: "binary"}))
