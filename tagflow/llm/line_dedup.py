"""Remove lines that many documents share, with levelled sorted runs of line digests.

Documents come in batches, highest ids first. The digests of a batch's lines are
anti-joined with the runs: those not seen before form a new sorted run, with the highest
document that has them as their keeper; all others are repeats. When a level has
``FAN_IN`` runs they are compacted into one of the next level, so a batch meets few runs
however many came before. At the end, lines with enough repeats are cut from every
document but the keeper.

A line's digest is that of the line without spaces and control characters (tab to carriage
return) at both ends and with A-Z lower-cased; shorter ones than ``SHORTEST`` are left alone.

Defined cases: a null or empty text is one empty line; rows with the same id are one
document, rows without an id too (it comes last); the keeper keeps its own repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import unused, widened, written

SHORTEST = 20
DOCUMENTS = 3
BATCHES = 4
FAN_IN = 3
_SPACE = " \t\n\x0b\x0c\r"


def line_digests(text: str | None) -> list[bytes | None]:
    """A digest for each line, or None for a short one."""
    lines = (line.strip(_SPACE) for line in (text or "").split("\n"))
    return [xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= SHORTEST else None for line in lines]


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, digests = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = set(line_digests(text.as_py())) - {None}
            ids += [key] * len(found)
            digests += found
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(ids, pa.int64())], ["line", "doc"])


class LineRuns:
    """Sorted runs of (line, keeper), in levels."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of distinct (line, doc); returns its repeats.

        A repeat is any but the highest document with a line that no run has yet.
        """
        fresh = lines.groupBy("line").agg(F.max("doc").alias("keeper"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run, "line", "left_anti")
        fresh = self._sorted(fresh)
        self.levels[0].append(fresh)
        for depth, level in enumerate(self.levels):
            if len(level) >= FAN_IN:
                merged = level[0]
                for run in level[1:]:
                    merged = merged.unionByName(run)
                self.levels[depth : depth + 2] = [[], [*(self.levels[depth + 1] if depth + 1 < len(self.levels) else []), self._sorted(merged)]]
        first = fresh.select(F.col("line").alias("own"), F.col("keeper"))
        return lines.join(first, (F.col("line") == F.col("own")) & (F.col("doc") == F.col("keeper")), "left_anti")

    @staticmethod
    def _sorted(run: DataFrame) -> DataFrame:
        return written(run.repartitionByRange("line").sortWithinPartitions("line"), "line-run")


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, documents: int = DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """(doc, lines): the line digests to cut from each document that has any."""
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.col(text_col).alias("text"))
    bounds = own.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    lines = written(own.mapInArrow(_digest_rows, "line binary, doc long"), "lines")
    runs, repeats = LineRuns(), None
    for low, high in reversed(list(zip([None, *bounds], [*bounds, None]))):
        if low is not None and low == high:
            continue
        batch = lines.filter((F.lit(low is None) | (F.col("doc") > F.lit(low))) & (F.lit(high is None) | (F.col("doc") <= F.lit(high))))
        found = written(runs.add(batch.distinct()), "line-repeats")
        repeats = found if repeats is None else repeats.unionByName(found)
    # As a table of its own, its size is known and Spark can split the join at very common lines.
    common = written(repeats.groupBy("line").count().filter(F.col("count") >= documents - 1).select("line"), "common-lines")
    return repeats.join(common, "line").groupBy("doc").agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without the lines that others keep, and with columns ``n_lines`` and ``n_dropped`` added.

    A text that loses nothing is left as it is, null included. New names that are taken get underscores.
    """
    cut = repeated_lines(docs, id_col, text_col, **options)
    key, lines = unused(docs, "cut_doc"), unused(docs, "cut_lines")
    cut = cut.select(F.col("doc").alias(key), F.col("lines").alias(lines))
    joined = docs.join(cut, F.coalesce(docs[id_col].cast("long"), F.lit(-(1 << 63))) == cut[key], "left").drop(key)
    at = docs.columns.index(text_col)
    counts = [unused(docs, "n_lines"), unused(docs, "n_dropped")]
    names = [*docs.columns, *counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch.column(at).to_pylist(), batch.column(len(names) - 2).to_pylist()):
                parts = (text or "").split("\n")
                n_lines.append(len(parts))
                if gone:
                    gone = set(gone)
                    kept = [line for line, digest in zip(parts, line_digests(text)) if digest not in gone]
                    n_dropped.append(len(parts) - len(kept))
                    text = "\n".join(kept)
                else:
                    n_dropped.append(0)
                texts.append(text)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names)

    return joined.mapInArrow(run, widened(docs, **dict.fromkeys(counts, "long")))
