"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. The vector of three letters in a row is the
product of the first's, permuted twice, the second's, permuted once, and the third's. A
text is the sum of its trigrams' vectors, a language the sum of its documents' (each
document counts alike, whatever its length), and a text gets the language whose profile
has the largest cosine with it. Profiles are centred on their mean before comparing, so
that what all languages share does not count.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; any letter is
enough for a prediction; equal cosines go to the language first in alphabetical order;
repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import unused, widened
from .textbytes import Texts, slices

SIZE = 512
SYMBOLS = 32
UNKNOWN = "und"
_UNIT = 1 << 20


class Profiles(NamedTuple):
    """Languages in alphabetical order, with a profile row each."""

    languages: list[str]
    vectors: np.ndarray


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for no letter, 1 to 26 for a to z, and the others spread over 31."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(len(table)):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            table[code] = low - 96 if 97 <= low < 123 else 27 + low % 5 if low < 0x250 else 1 + low % 31
    return table


@cache
def _trigram_vectors() -> np.ndarray:
    letters = np.random.Generator(np.random.PCG64(7)).choice(np.array([-1, 1], np.float32), (SYMBOLS, SIZE))
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, SIZE)


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """One trigram around each letter, and where each row's begin; word ends count as a symbol of their own."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
    padded = np.zeros(len(codes) + len(ends) + 1, np.int32)
    padded[np.arange(len(codes)) + np.repeat(np.arange(len(ends) - 1), np.diff(ends)) + 1] = _symbols()[codes]
    at = np.flatnonzero(padded)
    grams = (padded[at - 1] * SYMBOLS + padded[at]) * SYMBOLS + padded[at + 1]
    return grams, np.searchsorted(at, ends + np.arange(len(ends)) + 1)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles from all documents with a text and a language.

    Tasks send one vector per language; sums are whole numbers, so their order doesn't matter.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for texts in slices(batch.column(0)):
                grams, at = _trigrams(texts)
                shares = np.repeat(_UNIT // np.maximum(np.diff(at), 1), np.diff(at))
                own = languages[texts.first : texts.first + len(at) - 1]
                for language in set(own):
                    mine = np.repeat(own == language, np.diff(at))
                    found = np.bincount(grams[mine], shares[mine], SYMBOLS**3)
                    counts[language] = counts.get(language, 0) + found
        for language, found in counts.items():
            used = np.flatnonzero(found)
            vector = found[used] @ _trigram_vectors()[used].astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * SIZE), pa.array(np.arange(SIZE)), pa.array(vector.astype(np.int64))], ["lang", "i", "value"]
            )

    own = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sums = own.mapInArrow(bundle, "lang string, i long, value long").groupBy("lang", "i").agg(F.sum(F.col("value").cast("double")).alias("value"))
    rows = sums.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda x: x["value"]).alias("v")).collect()
    rows.sort(key=lambda r: r["lang"])
    vectors = np.array([r["v"] for r in rows], np.float64).reshape(len(rows), SIZE)
    return Profiles([r["lang"] for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def _judge(texts: Texts, profiles: Profiles) -> Iterator[tuple[str, float]]:
    centre = profiles.vectors.mean(0) if len(profiles.languages) > 1 else np.zeros(SIZE)
    centred = profiles.vectors - centre
    centred = centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    grams, at = _trigrams(texts)
    for i, j in zip(at[:-1], at[1:]):
        if i == j or not profiles.languages:
            yield UNKNOWN, 0.0
            continue
        counts = np.bincount(grams[i:j])
        used = np.flatnonzero(counts)
        text = counts[used].astype(np.float32) @ _trigram_vectors()[used]
        text = text / max(np.linalg.norm(text), 1e-9) - centre
        cosines = centred @ text / max(np.linalg.norm(text), 1e-9)
        best = int(np.argmax(cosines))
        yield profiles.languages[best], float(min(1.0, max(0.0, cosines[best])))


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """The documents with two columns added: ``lang_pred`` and ``lang_score`` (0 to 1), or with underscores if taken."""
    names = [unused(docs, "lang_pred"), unused(docs, "lang_score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for texts in slices(batch.column(batch.schema.names.index(text_col))) for x in _judge(texts, profiles)]
            languages, scores = [x[0] for x in found], [x[1] for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, *names]
            )

    return docs.mapInArrow(run, widened(docs, **dict(zip(names, ("string", "double")))))


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """A fixed fold of the rows, by the checksum of the id written as text."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(False))
