"""Whitening directions of embeddings, by orthogonal reduction instead of a covariance matrix.

Squaring the data into a covariance loses half of the digits; this works on the centred rows
themselves. Every task reduces its rows block by block to the triangular factor R of a QR
decomposition, and the factors, at most as many rows as dimensions, are stacked and reduced
again until one is left. On the driver, Householder reflections make R bidiagonal, the dqds
algorithm finds its singular values to high relative accuracy, and a twisted factorisation
gives each wanted direction. A singular value s of n centred rows belongs to the variance
s * s / n.

Only factors cross the network: dimensions squared, whatever the number of rows.

Defined cases: vectors that are null, empty, or hold null, NaN or infinite entries are left
out of ``usable``; shorter vectors count as if they ended in zeros; repeated rows count each.
Directions without variance (to double precision) can't be whitened and are left out, so equal
vectors have no directions at all, and neither has an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .shared import unused, widened

BLOCK = 4096  # rows reduced at a time
FACTORS = 32  # tasks that stack the factors of all others
EPS = float(np.finfo(float).eps)
TINY = float(np.finfo(float).tiny)


class Whitening(NamedTuple):
    """A fit to ``count`` vectors: sums by dimension, and a row of ``directions`` for each of ``variances``.

    ``total`` is the variance of all dimensions together.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vectors.filter(F.coalesce((F.size(vector_col) > 0) & F.forall(vector_col, finite), F.lit(False)))


def _blocks(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Rows of a list column as matrices of up to ``BLOCK`` rows, short ones filled up with zeros."""
    for first in range(0, len(column), BLOCK):
        part = column.slice(first, BLOCK)
        sizes = part.value_lengths().to_numpy(zero_copy_only=False)
        values = part.flatten().to_numpy(zero_copy_only=False)
        if (sizes == width).all():
            yield values.reshape(-1, width)
        else:
            block = np.zeros((len(part), width), values.dtype)
            block[np.arange(width) < sizes[:, None]] = values
            yield block


def _sums(vectors: DataFrame, vector_col: str) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each dimension; sums of whole numbers are exact up to 2**53."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(0)
        for batch in batches:
            column = batch.column(0)
            count += len(column)
            width = max(len(sums), int(column.value_lengths().to_numpy(zero_copy_only=False).max(initial=0)))
            sums = np.append(sums, np.zeros(width - len(sums)))
            for block in _blocks(column, width):
                sums += block.sum(axis=0, dtype=np.float64)
        # Dimension -1 holds the count.
        yield pa.RecordBatch.from_pydict({"dimension": np.arange(-1, len(sums)), "total": np.append(float(count), sums)})

    parts = vectors.select(vector_col).mapInArrow(add_up, "dimension long, total double")
    found = {r["dimension"]: r["total"] for r in parts.groupBy("dimension").agg(F.sum("total").alias("total")).collect()}
    return int(found.pop(-1, 0)), np.array([found[i] for i in range(len(found))])


def _reduced(rows: DataFrame, vector_col: str, centre: np.ndarray) -> DataFrame:
    """The triangular factor of each task's rows less ``centre``, as rows of its own."""

    def triangular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, len(centre)))
        for batch in batches:
            for block in _blocks(batch.column(0), len(centre)):
                factor = np.linalg.qr(np.vstack([factor, block - centre]), mode="r")
        yield pa.RecordBatch.from_pydict({"factor": pa.array(list(factor), pa.list_(pa.float64()))})

    return rows.select(vector_col).mapInArrow(triangular, "factor array<double>")


def centred_factor(vectors: DataFrame, vector_col: str, mean: np.ndarray) -> np.ndarray:
    """The triangular factor R of all rows less their mean."""
    zero = np.zeros(len(mean))
    factors = _reduced(vectors, vector_col, mean)
    factors = _reduced(factors.repartition(FACTORS), "factor", zero)
    factors = _reduced(factors.repartition(1), "factor", zero).collect()
    square = np.zeros((len(mean), len(mean)))
    rows = np.array([r["factor"] for r in factors]).reshape(-1, len(mean))
    square[: len(rows)] = rows
    return square


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of a square matrix after Householder reflections from both sides.

    Also the reflections from the right, by their unit vectors: the i-th acts on columns i + 1
    and after.
    """
    b, n, right = matrix.copy(), len(matrix), []

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x / max(np.abs(x).max(initial=0.0), TINY)
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(n):
        v = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(v, v @ b[i:, i:])
        if i < n - 1:
            v = reflector(b[i, i + 1 :])
            b[i:, i + 1 :] -= 2 * np.outer(b[i:, i + 1 :] @ v, v)
            right.append(v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step; a shift above the least value makes a pivot negative."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], []
    for above, after in zip(e, q[1:]):
        pivots.append(d)
        new_q.append(d + above)
        ratio = after / new_q[-1] if new_q[-1] else 0.0
        new_e.append(above * ratio)
        d = d * ratio - shift
    return new_q + [d], new_e, pivots + [d]


def singular_squares(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by dqds.

    Each round takes a step without a shift. Its pivots give a bound below the least value (the
    inverse of the sum of their inverses), as do the rows' discs; a step shifted by the greater
    one follows. Values are taken off at the end once the last off-diagonal is negligible, and
    blocks apart from each other are worked on separately.
    """
    found = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * q[i] or e[i] <= EPS * shifted), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, pivots = _qd_step(q, e, 0.0)
            if min(pivots) <= 0:
                continue
            beside = [0.0, *np.sqrt(np.multiply(q[:-1], e)).tolist(), 0.0]
            disc = min(q[i] + (e[i - 1] if i else 0.0) - beside[i] - beside[i + 1] for i in range(len(q)))
            shift = max(1 / sum(1 / d for d in pivots), disc) * (1 - 4 * EPS)
            next_q, next_e, pivots = _qd_step(q, e, shift)
            if min(pivots) >= 0:
                q, e, shifted = next_q, next_e, shifted + shift
        found.append(q[0] + shifted)
    return np.sort(np.maximum(found, 0))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit right singular vectors of an upper bidiagonal matrix for a squared singular value.

    Two factorisations, from the top and from the bottom, meet at a row. Where their pivots
    leave the least, the vector is most accurate; vectors from the other rows follow in order.
    """
    n = len(diagonal)
    q, e, both = diagonal**2, above**2, diagonal[:-1] * above
    least = EPS * EPS * max(q.max(), TINY / EPS**2)
    safe = lambda pivot: pivot if abs(pivot) > least else least
    down, up = np.empty(n - 1), np.empty(n - 1)
    top, bottom = np.empty(n), np.empty(n)
    top[0], bottom[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = safe(top[i] + q[i])
        down[i] = both[i] / pivot
        top[i + 1] = e[i] * (top[i] / pivot) - value
    for i in range(n - 2, -1, -1):
        pivot = safe(e[i] + bottom[i + 1])
        up[i] = both[i] / pivot
        bottom[i] = q[i] * (bottom[i + 1] / pivot) - value
    for row in np.argsort(np.abs(top + bottom + value), kind="stable"):
        vector = np.zeros(n)
        vector[row] = 1.0
        for i in range(row - 1, -1, -1):
            vector[i] = -down[i] * vector[i + 1]
        for i in range(row, n - 1):
            vector[i + 1] = -up[i] * vector[i]
        length = np.linalg.norm(vector)
        if np.isfinite(length):
            yield vector / length


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The squared singular values of R, and the right singular vectors of up to ``most`` of the largest."""
    diagonal, above, right = bidiagonalise(factor)
    values = singular_squares(diagonal, above)
    kept = values[:most][values[:most] > len(values) * EPS * EPS * max(values[0], TINY)]
    vectors: list[np.ndarray] = []
    for value in kept:
        # Close values can give one vector twice: take one with enough that is new, or with the most.
        best, most_new = np.zeros(len(values)), 0.0
        for vector in twisted_vectors(diagonal, above, value):
            for _ in range(2):
                for other in vectors:
                    vector = vector - (other @ vector) * other
            length = np.linalg.norm(vector)
            if length > most_new:
                best, most_new = vector / length, length
            if length > 0.5:
                break
        for other in vectors:
            best = best - (other @ best) * other
        vectors.append(best / max(np.linalg.norm(best), TINY))
    directions = np.array(vectors).reshape(-1, len(values))
    for i in range(len(right) - 1, -1, -1):
        directions[:, i + 1 :] -= 2 * np.outer(directions[:, i + 1 :] @ right[i], right[i])
    return values, directions


def learn_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening:
    """Fit up to ``components`` whitening directions to all vectors; pass only ``usable`` ones."""
    count, sums = _sums(vectors, vector_col)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    values, directions = principal_directions(centred_factor(vectors, vector_col, sums / count), components)
    return Whitening(count, sums, directions, values[: len(directions)] / count, float(values.sum()) / count)


def whiten(vectors: DataFrame, fit: Whitening, vector_col: str = "embedding", whitened_col: str = "whitened") -> DataFrame:
    """``vectors`` with an array of their whitened components, largest variance first.

    Over the vectors of the fit they have mean 0, variance 1 and no correlation. Columns keep
    their names; the new one gets underscores added if its name is taken.
    """
    name = unused(vectors, whitened_col)
    scaled = fit.directions.T / np.sqrt(fit.variances)
    mean = fit.sums / max(fit.count, 1)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(vector_col))
            found = [(block - mean) @ scaled for block in _blocks(column, len(mean))]
            values = np.concatenate([f.ravel() for f in found]) if found else np.zeros(0)
            ends = np.arange(len(column) + 1, dtype=np.int32) * scaled.shape[1]
            arrays = [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, name])

    return vectors.mapInArrow(projected, widened(vectors, **{name: ArrayType(DoubleType())}))


def identity_error(whitened: DataFrame, whitened_col: str, components: int) -> float:
    """The largest absolute entry of the whitened components' covariance less the identity, measured on all rows."""
    if not components:
        return 0.0
    at = lambda i: F.col(whitened_col)[i]
    means = whitened.agg(*[F.avg(at(i)) for i in range(components)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.avg((at(i) - F.lit(means[i])) * (at(j) - F.lit(means[j]))) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
