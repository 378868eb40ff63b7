"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are few and nobody has looked at the rest, so the rest is taken
as unlabelled, not as clean. Over unlabelled text the risk of calling a document clean
counts wrongly for the toxic share in it; the estimator subtracts that share, known as the
class prior, and never lets the corrected part go below zero. A linear model in numpy is
trained on it from a bounded sample and applied to all texts.

A document's features are its distinct words and word beginnings, hashed. Only those are
used whose share differs clearly between the toxic and the unlabelled sample.

Defined cases: a null, empty or wordless text has the model's score for no features; repeated
rows get the same score; without a toxic label, every text has the same low score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import sampled, unused, widened
from .textbytes import Texts, slices, split_words

BITS = 20
HEADS = (4, 5, 6)
#: Bounds of the training sample, in documents.
POSITIVES, UNLABELLED = 4000, 12000
ROUNDS, BATCH, RATE, DECAY = 40, 512, 0.03, 1e-5
SEEN_IN, TELLING = 8, 5.0


class ToxicityModel(NamedTuple):
    """Features in ascending order with their weights, and the weight of every text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: Texts, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a slice; with ``among``, only those features, by their position in it."""
    words = split_words(texts)
    rows = words.rows()
    keys = []
    for kind, hashes in enumerate([words.hashes, *(words.heads(n) for n in HEADS)]):
        found = ((hashes >> np.uint64(44)) ^ np.uint64(kind * 0x2545F)).astype(np.int64)
        if among is not None:
            at = np.minimum(np.searchsorted(among, found), len(among) - 1)
            hit = among[at] == found
            keys.append((rows[hit] << BITS) | at[hit])
        else:
            keys.append((rows << BITS) | found)
    distinct = np.unique(np.concatenate(keys))
    return distinct >> BITS, distinct & ((1 << BITS) - 1)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = []
        for texts in slices(batch.column(1)):
            rows, features = _features(texts)
            ends = np.searchsorted(rows, np.arange(len(texts.offsets)))
            made += [features[i:j].astype(np.uint32).tobytes() for i, j in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["toxic", "features"])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic"
) -> ToxicityModel:
    """A model from ``labels`` (id and 1 for toxic) and from any of ``docs`` as unlabelled text.

    The class prior is the toxic share of all labels.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).alias("toxic")).dropna()
    share = marks.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not share:
        return ToxicityModel(np.zeros(1, np.int64), np.zeros(1), -5.0)
    ids = docs.select(F.col(id_col).alias("id"))
    chosen = sampled(marks.filter("toxic = 1").distinct(), POSITIVES, 5, "id").unionByName(sampled(ids, UNLABELLED, 5, "id").withColumn("toxic", F.lit(0)))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = own.join(chosen, "id").select(F.col("toxic").cast("int"), "text").mapInArrow(_feature_lists, "toxic int, features binary").collect()
    rows.sort(key=lambda r: (r["toxic"], bytes(r["features"])))
    return _train([np.frombuffer(r["features"], np.uint32) for r in rows], np.array([r["toxic"] for r in rows], bool), float(share))


def _train(lists: list[np.ndarray], toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Adam on mini-batches with the non-negative risk under the logistic loss."""
    seen = np.bincount(np.concatenate(lists).astype(np.int64), minlength=1 << BITS)
    among_toxic = np.bincount(np.concatenate([x for x, t in zip(lists, toxic) if t]).astype(np.int64), minlength=1 << BITS)
    n, n_toxic = len(lists), int(toxic.sum())
    # How far a feature's share in toxic texts is from that in the others, in standard errors.
    share = seen / n
    error = np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / n_toxic + 1 / max(n - n_toxic, 1)))
    apart = np.abs(among_toxic / n_toxic - (seen - among_toxic) / max(n - n_toxic, 1)) / error
    used = np.flatnonzero((seen >= SEEN_IN) & (apart >= TELLING))
    number = np.full(1 << BITS, -1)
    number[used] = np.arange(len(used))
    lists = [x[x >= 0] for x in (number[f] for f in lists)]
    weights = np.zeros(len(used) + 1)  # the last one is the bias
    weights[-1] = np.log(prior / (1 - prior)) if prior < 1 else 5.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    random, step = np.random.Generator(np.random.PCG64(3)), 0
    positives, others = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    for _ in range(ROUNDS):
        order = random.permutation(others)
        for at in range(0, len(order), BATCH):
            some = [random.choice(positives, min(len(positives), BATCH // 2), replace=False), order[at : at + BATCH]]
            rows = np.concatenate(some)
            features = np.concatenate([np.append(lists[i], len(used)) for i in rows])
            which = np.repeat(np.arange(len(rows)), [len(lists[i]) + 1 for i in rows])
            chance = 1 / (1 + np.exp(-np.clip(np.bincount(which, weights[features], len(rows)), -30, 30)))
            p = len(some[0])
            # The risk of calling unlabelled text clean, less what its toxic share adds to it.
            clean_risk = -np.log1p(-chance[p:]).mean() + prior * np.log1p(-chance[:p]).mean()
            pull = np.zeros(len(rows))
            if clean_risk >= 0:
                pull[:p] = -prior / p
                pull[p:] = chance[p:] / (len(rows) - p)
            else:  # below zero: step back from it
                pull[:p] = prior * chance[:p] / p
                pull[p:] = -chance[p:] / (len(rows) - p)
            gradient = np.bincount(features, pull[which], len(weights)) + DECAY * weights
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    # Put the even chance between the scores of the likeliest unlabelled texts, as many as the
    # prior says are toxic, and of the others; taken a little to either side of that rank.
    totals = np.sort([weights[lists[i]].sum() + weights[-1] for i in others])
    near = [totals[int(max(0, 1 - part * prior) * (len(totals) - 1))] for part in (0.8, 1.2)]
    weights[-1] -= np.clip(np.mean(near), -4, 4)
    keep = np.flatnonzero(weights[:-1])
    if not len(keep):
        return ToxicityModel(np.zeros(1, np.int64), np.zeros(1), float(weights[-1]))
    return ToxicityModel(used[keep], weights[keep], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents with column ``toxicity`` (0 to 1) added, or ``toxicity_`` if that name is taken."""
    name = unused(docs, "toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for texts in slices(batch.column(batch.schema.names.index(text_col))):
                rows, at = _features(texts, model.features)
                sums.append(np.bincount(rows, model.weights[at], len(texts.offsets) - 1))
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(run, widened(docs, **{name: "double"}))
