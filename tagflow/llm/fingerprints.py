"""Document fingerprints from content-defined chunks.

A gear hash runs over the text's UTF-8 bytes; a chunk ends where its value meets a
mask. The mask is strict until a chunk has the normal size and loose after it, so
chunk sizes stay near the normal one. Ends depend only on nearby bytes: an insertion
or a cut changes the chunks around it and leaves the others alone. A fingerprint is
the set of chunk digests, each with the number of bytes it covers, and the likeness
of two texts is the share of bytes in common chunks, seen from the longer text.

Defined cases: a null text is empty; an empty text has the empty fingerprint, which is
wholly like itself and unlike any other. Repeated chunks add up their bytes.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Chunk sizes in bytes, small enough that a text of one line has several chunks.
SMALLEST, NORMAL, LARGEST = 6, 16, 64
STRICT, LOOSE = np.uint32(0x1F000000), np.uint32(0x07000000)
WINDOW = 32
_GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 32, 256, dtype=np.uint32)
_ENTRY = np.dtype([("digest", "<u4"), ("bytes", "<u4")])


def gear(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: a sum over the last 32 bytes, shifted by their distance."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        longer = h.copy()
        longer[step:] += h[:-step] << np.uint32(step)
        h = longer
    return h


def chunk_ends(text: bytes, start: int = 0) -> list[int]:
    """Chunk ends of ``text`` from the chunk that begins at ``start``; the last end is the text's."""
    size = len(text)
    if start >= size:
        return []
    back = max(0, start - WINDOW + 1)
    h = gear(np.frombuffer(text, np.uint8)[back:])
    loose = np.flatnonzero((h & LOOSE) == 0)
    strict = (loose[(h[loose] & STRICT) == 0] + back + 1).tolist()
    loose = (loose + back + 1).tolist()
    ends, at = [], start
    while size - at > SMALLEST:
        end = min(at + LARGEST, size)
        k = bisect_left(strict, at + SMALLEST)
        if k < len(strict) and strict[k] < at + NORMAL:
            end = strict[k]
        else:
            k = bisect_left(loose, at + NORMAL)
            if k < len(loose) and loose[k] < end:
                end = loose[k]
        ends.append(end)
        at = end
    if at < size:
        ends.append(size)
    return ends


def chunk_set(text: bytes, ends: list[int]) -> np.ndarray:
    """Distinct chunk digests, ascending, with the bytes each covers."""
    starts = [0, *ends[:-1]]
    digests = np.fromiter((xxhash.xxh32_intdigest(text[i:j]) for i, j in zip(starts, ends)), np.uint32, len(ends))
    distinct, which = np.unique(digests, return_inverse=True)
    found = np.zeros(len(distinct), _ENTRY)
    found["digest"] = distinct
    found["bytes"] = np.bincount(which, np.subtract(ends, starts), len(distinct)) if len(ends) else 0
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bytes in common chunks over the bytes of the longer text: the smaller of both containments."""
    whole = max(int(a["bytes"].sum()), int(b["bytes"].sum()))
    if not whole:
        return 1.0
    _, i, j = np.intersect1d(a["digest"], b["digest"], assume_unique=True, return_indices=True)
    return float(np.minimum(a["bytes"][i], b["bytes"][j]).sum()) / whole


def fingerprint(text: str | None) -> str:
    """A text's fingerprint as text."""
    data = (text or "").encode()
    return encode(chunk_set(data, chunk_ends(data)))


def encode(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.tobytes()).decode()


def decode(fingerprint_text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint_text), _ENTRY)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.string())], ["id", "fingerprint"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def _slice_number(key: Column, bounds: list[int]) -> Column:
    """How many of the descending bounds are at or above the key, less one.

    Counts whole runs of bounds first, then those within one run, so the work for a row
    follows the square root of the number of bounds.
    """
    width = max(1, int(len(bounds) ** 0.5))
    coarse = F.size(F.filter(F.lit(bounds[::width]), lambda b: b >= key)) - 1
    within = F.slice(F.lit(bounds), coarse * width + 1, F.lit(width))
    return coarse * width + F.size(F.filter(within, lambda b: b >= key)) - 1


def neighbour_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its last third overwritten by the next document's start.

    The next document has the next lower id; the lowest is followed by the highest. A
    null id counts as the lowest, and rows with one id follow each other by text hash.
    Rows are dealt out in contiguous ranges of ids whose bounds are quantiles of the
    ids; each range also gets the first row of the next one, so every text is moved once
    and no range grows with a hot key. Columns: id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """
    lowest = -(1 << 63)
    own = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = own.agg(F.max("key"), F.percentile_approx("key", [i / parts for i in range(1, parts)], 20 * parts)).first()
    top = found[0] if found[0] is not None else lowest
    bounds = sorted({top, *(found[1] or [])}, reverse=True)
    number = _slice_number(F.col("key"), bounds).cast("int")
    is_first = F.element_at(F.lit(bounds), F.col("part") + 1) == F.col("key")
    here = F.struct(F.col("part"), F.lit(0).alias("extra"))
    before = F.struct(F.pmod(F.col("part") - 1, F.lit(len(bounds))).alias("part"), F.lit(1).alias("extra"))
    dealt = (
        own.withColumn("part", number)
        .withColumn("place", F.explode(F.when(is_first, F.array(here, before)).otherwise(F.array(here))))
        .select("id", "key", "text", "place.part", "place.extra")
        .repartition("part")
        .sortWithinPartitions("part", "extra", F.desc("key"), F.xxhash64("text"), "text")
        .select("id", "text", "part", "extra")
    )
    kind = own.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string,"
        " edited_fingerprint string, near_edited double, near_next double"
    )
    return dealt.mapInArrow(_compare_neighbours, schema).withColumnRenamed("id", id_col)


_FIELDS = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk rows sorted by range; a row is answered once the one after it is known."""
    before = None
    for batch in batches:
        out = []
        ids = batch.column(0)
        for i, (text, part, extra) in enumerate(zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)))):
            if before is not None and before[4] and extra and before[3] == part:
                continue  # another row with the id that begins the next range
            data = text.encode()
            ends = chunk_ends(data)
            row = (ids[i].as_py(), text, (data, ends, chunk_set(data, ends)), part, extra)
            if before is not None and not before[4]:
                out.append(_answer(before, row))
            before = row
        if out:
            columns = list(zip(*out))
            kinds = [ids.type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _FIELDS)


def _answer(row: tuple, following: tuple) -> tuple:
    text, (data, ends, chunks) = row[1], row[2]
    cut = len(text) - len(text) // 3
    kept = text[:cut].encode()
    edited = kept + following[1][: len(text) - cut].encode()
    # Chunks that end before the cut stay as they are.
    same = ends[: bisect_left(ends, len(kept))] if edited != data else ends
    edited_ends = same + chunk_ends(edited, same[-1] if same else 0)
    edited_chunks = chunk_set(edited, edited_ends)
    return (
        row[0],
        len(text),
        hashlib.sha256(edited).hexdigest(),
        encode(chunks),
        encode(edited_chunks),
        likeness(chunks, edited_chunks),
        likeness(chunks, following[2][2]),
    )
