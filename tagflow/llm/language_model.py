"""Score texts with a hashed maximum-entropy language model.

The softmax is factored: a word's probability is that of its class, given the words before
it, times that of the word within its class. Classes are word endings, hashed, so every
word has one; the end of the text is a class by itself. A class is predicted by a
log-linear model with a weight for each hashed feature and class: the word before, the
endings of the two before, and, skipping one, the word and the ending further back. Within
a class, words have their smoothed share of the training text, and all unknown words of a
class together count as one word.

Words are counted over all training text by Spark. The weights start from the counts of
features and classes over all training text and are corrected by gradient updates: each
update's gradient is summed over tasks from its own fold of the documents, and together
the folds are all documents. Scoring is numpy on whole slices of text; the most frequent
words' counts are sent to the tasks, and the other words of each document are joined with
the table of counts.

Defined cases: a null or empty text is just an end; rows with the same id and text get the
same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import written
from .textbytes import Texts, slices, split_words

CLASSES = 64
ENDING = 3
WORD_BITS, SKIP_BITS = 13, 12
#: First weight row of each feature kind, and the number of rows; the last row is for every text.
KINDS = np.cumsum([0, 1 << WORD_BITS, CLASSES * CLASSES, 1 << SKIP_BITS, CLASSES])
FEATURES = int(KINDS[-1]) + 1
UPDATES, RATE = 4, 0.4
#: Most words whose counts are sent to every task.
FREQUENT = 1 << 18
#: Bytes of text that a task reads for one table of sums, which takes up to some MB.
TASK_BYTES = 16 << 20
COUNT_AT_ONCE = 1_000_000
#: Tokens whose chances are worked out, and whose gradient is added up, at a time.
CHANCES_AT_ONCE, GRADIENT_AT_ONCE = 512, 1 << 15
_BLOCK = 512
_FIXED = 1024.0


class Tokens(NamedTuple):
    """Tokens of a slice: word hashes (0 for an end), classes (0 for an end), and where each row's begin."""

    words: np.ndarray
    classes: np.ndarray
    row_at: np.ndarray


class Vocabulary(NamedTuple):
    """Counts of training tokens: the table of all words, the frequent ones, and totals by class."""

    table: DataFrame
    frequent: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    class_log: np.ndarray


def tokens(texts: Texts) -> Tokens:
    """Words with an end after each row's."""
    words = split_words(texts)
    rows = len(words.row_at) - 1
    at = np.arange(len(words.hashes)) + words.rows()
    hashes = np.zeros(len(at) + rows, np.uint64)
    classes = np.zeros(len(hashes), np.int64)
    hashes[at] = words.hashes
    classes[at] = (words.tails(ENDING) >> np.uint64(40)).astype(np.int64) % (CLASSES - 1) + 1
    return Tokens(hashes, classes, words.row_at + np.arange(rows + 1))


def features(text: Tokens) -> np.ndarray:
    """Weight rows of each token's context, one column for each kind."""
    n = len(text.words)
    place = np.arange(n) - np.repeat(text.row_at[:-1], np.diff(text.row_at))

    def back(values: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(n, values.dtype)
        out[k:] = values[: n - k]
        return np.where(place >= k, out, values.dtype.type(0))

    word = lambda k, bits: (back(text.words, k) >> np.uint64(64 - bits)).astype(np.int64)
    ending = lambda k: back(text.classes, k)
    return np.stack([word(1, WORD_BITS), ending(1) * CLASSES + ending(2), word(2, SKIP_BITS), ending(3)], 1) + KINDS[:-1]


def _chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Unnormalised chances of all classes. Quickest for few tokens at once, whose chances fit the processor's cache."""
    total = weights.take(rows[:, 0], 0)
    total += weights[-1]
    part = np.empty_like(total)
    for k in range(1, rows.shape[1]):
        total += weights.take(rows[:, k], 0, out=part, mode="clip")  # the default mode copies ``out``
    return np.exp(np.minimum(total, 80, out=total), out=total)


def class_log10(weights: np.ndarray, text: Tokens, at_once: int = CHANCES_AT_ONCE) -> np.ndarray:
    """log10 of the chance of each token's class."""
    rows, out = features(text), np.zeros(len(text.words))
    for i in range(0, len(out), at_once):
        chances = _chances(weights, rows[i : i + at_once])
        own = chances[np.arange(len(chances)), text.classes[i : i + at_once]]
        out[i : i + at_once] = np.log10(own / chances.sum(1))
    return out


def count_words(training: DataFrame, text_col: str = "text") -> Vocabulary:
    """Count all words of the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            words = np.concatenate([w for w, _ in held])
            classes = np.concatenate([c for _, c in held])
            found, first, counts = np.unique(words, return_index=True, return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(counts)], ["word", "class", "n"]
            )

        for batch in batches:
            for texts in slices(batch.column(0)):
                text = tokens(texts)
                held.append((text.words, text.classes))
                if sum(len(w) for w, _ in held) >= COUNT_AT_ONCE:
                    yield flush()
        if held:
            yield flush()

    counted = training.select(text_col).mapInArrow(run, "word long, class int, n long")
    table = written(counted.groupBy("word", "class").agg(F.sum("n").alias("n")), "words")
    totals = table.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()
    size = np.ones(CLASSES)
    for row in totals:
        if row["class"]:
            size[row["class"]] = row["n"] + row["distinct"] + 1
    top = _most_frequent(table.filter("class > 0").select("word", "n")).toPandas()
    words, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(words)
    texts = sum(r["n"] for r in totals if not r["class"])
    return Vocabulary(table, words[order], counts[order], texts, sum(r["n"] for r in totals), sum(r["distinct"] for r in totals), np.log10(size))


def _most_frequent(words: DataFrame) -> DataFrame:
    """All words above a count that at most ``FREQUENT`` words reach, found from how many have which count."""
    level = F.floor(F.log2("n") * 16)
    left, lowest = FREQUENT, None
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["level"]
    return words.filter(F.lit(False) if lowest is None else level >= lowest)


def _sum_over_tasks(docs: DataFrame, text_col: str, tasks: int, measure: Callable[[Tokens, np.ndarray], None]) -> np.ndarray:
    """Add up what ``measure`` writes into a (CLASSES, FEATURES) array in each of some tasks.

    The sums are returned with a row for each feature. Whole numbers are summed, so the order of tasks doesn't matter. Tables travel in blocks of
    rows; those without any count don't. A task adds up its blocks as they come.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = np.zeros((CLASSES, FEATURES))
        for batch in batches:
            for texts in slices(batch.column(0), 1 << 18):
                measure(tokens(texts), measured)
        total = np.ascontiguousarray(measured.T)
        yield from blocks({i: total[at : at + _BLOCK] for i, at in enumerate(range(0, FEATURES, _BLOCK))}, _FIXED)

    def blocks(totals: dict[int, np.ndarray], scale: float = 1.0) -> Iterator[pa.RecordBatch]:
        for block, part in totals.items():
            if part.any():
                whole = np.rint(part * scale).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([whole], pa.binary())], ["block", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_buffer(), np.int64)
                totals[block] = totals[block] + part if block in totals else part
        yield from blocks(totals)

    schema = "block long, total binary"
    parts = docs.select(text_col).coalesce(tasks).mapInArrow(run, schema)
    out = np.zeros((FEATURES, CLASSES))
    for row in parts.repartition("block").mapInArrow(add, schema).collect():
        part = np.frombuffer(row["total"], np.int64).reshape(-1, CLASSES) / _FIXED
        out[row["block"] * _BLOCK : row["block"] * _BLOCK + len(part)] = part
    return out


def _count_features(text: Tokens, total: np.ndarray) -> None:
    rows = features(text)
    for k in range(rows.shape[1]):
        low, high = KINDS[k], KINDS[k + 1]
        found = np.bincount(text.classes * (high - low) + rows[:, k] - low, minlength=(high - low) * CLASSES)
        total[:, low:high] += found.reshape(CLASSES, -1)
    total[:, -1] += np.bincount(text.classes, minlength=CLASSES)


def _surplus_features(weights: np.ndarray) -> Callable[[Tokens, np.ndarray], None]:
    """Measures how often features and classes meet, less what the weights expect."""

    def measure(text: Tokens, total: np.ndarray) -> None:
        rows = features(text)
        for i in range(0, len(rows), GRADIENT_AT_ONCE):
            add(rows[i : i + GRADIENT_AT_ONCE], text.classes[i : i + GRADIENT_AT_ONCE], total)

    def add(rows: np.ndarray, classes: np.ndarray, total: np.ndarray) -> None:
        surplus = np.empty((CLASSES, len(rows)))
        for i in range(0, len(rows), CHANCES_AT_ONCE):
            chances = _chances(weights, rows[i : i + CHANCES_AT_ONCE])
            chances /= chances.sum(1, keepdims=True)
            np.negative(chances.T, out=surplus[:, i : i + CHANCES_AT_ONCE])
        surplus[classes, np.arange(len(rows))] += 1
        total[:, -1] += surplus.sum(1)
        for k in range(rows.shape[1]):
            low, high = KINDS[k], KINDS[k + 1]
            at = rows[:, k] - low
            for own, part in zip(total[:, low:high], surplus):
                own += np.bincount(at, part, high - low)

    return measure


def learn_weights(training: DataFrame, id_col: str = "doc_id", text_col: str = "text", updates: int = UPDATES) -> np.ndarray:
    """Weights of every feature and class. Each document is in the gradient of one update."""
    size = training.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    tasks = int(size // TASK_BYTES) + 1
    seen = _sum_over_tasks(training, text_col, tasks, _count_features)
    share = (seen[-1] + 1) / (seen[-1].sum() + CLASSES)
    smoothed = (seen + 20 * share) / (seen.sum(1, keepdims=True) + 20)
    weights = np.log(smoothed / share) * 0.5
    weights[-1] = np.log(share)
    fold = F.pmod(F.xxhash64(F.lit(1), id_col), F.lit(updates))
    for update in range(updates):
        weights = weights.astype(np.float32)
        surplus = _sum_over_tasks(training.filter(fold == update), text_col, tasks, _surplus_features(weights))
        # The gradient, scaled by how much text each weight acts on.
        weights = weights + RATE * np.clip(surplus / (seen / updates + 5), -1, 2)
    return weights.astype(np.float32)


def score_texts(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_tokens, n_known, base_score (words by their counts alone) and score, as log10."""
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    frequent, logs, class_log = vocabulary.frequent, np.log10(vocabulary.counts + 1.0), vocabulary.class_log

    def is_frequent(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(frequent):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        return at, frequent[at] == words

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for texts in slices(batch.column(1)):
                words = split_words(texts)
                left = ~is_frequent(words.hashes)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.hashes[left].view(np.int64)), pa.array(keys[texts.first + words.rows()[left]])], ["word", "key"]
                )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(2)):
                text = tokens(texts)
                at, known = is_frequent(text.words)
                count_log = np.where(known, logs[at] if len(logs) else 0.0, 0.0)
                rest = class_log10(weights, text) - class_log[text.classes]
                per_row = lambda x: np.add.reduceat(x, text.row_at[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).slice(texts.first, len(text.row_at) - 1) for k in (0, 1)),
                        pa.array(np.diff(text.row_at)),
                        pa.array(per_row(known.astype(np.int64))),
                        pa.array(per_row(count_log)),
                        pa.array(per_row(rest)),
                    ],
                    ["id", "key", "n_tokens", "known", "count_log", "rest"],
                )

    kind = own.schema["id"].dataType.simpleString()
    scored = own.mapInArrow(score, f"id {kind}, key long, n_tokens long, known long, count_log double, rest double")
    counts = vocabulary.table.filter("class > 0").select(F.col("word").alias("of"), "n")
    others = own.select("key", "text").mapInArrow(rare, "word long, key long").join(counts, F.col("word") == F.col("of"))
    others = others.groupBy("key").agg(F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("count_log"))
    # Rows with one key are copies; their words were joined once for each.
    copies = scored.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.collect_list(F.struct("id", "n_tokens", "known", "count_log", "rest")).alias("rows"))
    joined = copies.join(others.toDF("other_key", "other_known", "other_log"), F.col("key") == F.col("other_key"), "left")
    end = int(vocabulary.texts > 0)
    known = F.col("row.known") + F.coalesce(F.col("other_known") / F.col("copies"), F.lit(0)).cast("long") + end
    log = F.col("row.count_log") + F.coalesce(F.col("other_log") / F.col("copies"), F.lit(0.0))
    base = log + float(np.log10(vocabulary.texts + 1)) - F.col("row.n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return joined.withColumn("row", F.explode("rows")).select(
        "row.id", "row.n_tokens", known.alias("n_known"), base.alias("base_score"), (log + F.col("row.rest")).alias("score")
    )
