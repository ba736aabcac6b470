"""Whitening of embeddings: principal components, each scaled to unit variance.

Components come from Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. Each
step multiplies a direction v by X, which gives a value per row, and those values by
X transposed, which gives the next direction. Both products happen in one pass over the
rows, and only sums as long as a vector reach the driver. New directions on either side
are made orthogonal to all earlier ones. As many steps as a vector has entries span every
direction, so equal variances are told apart too. The singular values and vectors of the
small bidiagonal matrix then are the deviations and components.

The vectors of values over all rows, u, aren't stored: each is X times a known combination of
directions, and its products with earlier ones follow from sums that are already there.

Vectors hold whole numbers, for which counts, sums and distances are exact; see
``whole_numbers`` for turning others into such. Vectors that are null or hold a null take
no part; a table without any others gives no rows. All must have the same length. Repeated
rows count as often as they occur. Components without variance are left out, so there
can be fewer than asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.llm.shared import saved

BLOCK_BYTES = 1 << 20
NO_VARIANCE = 1e-12
WHITENED = "vec_id long, component int, deviation long, whitened double"


def whole_numbers(vector: str | Column, scale: float) -> Column:
    """The entries of a vector times ``scale``, rounded down; null for those that aren't finite."""
    finite = F.transform(vector, lambda x: F.when(F.abs(x) < float("inf"), x.cast("double")))
    return F.transform(finite, lambda x: F.floor(x * scale))


def blocks_of(vectors: DataFrame) -> DataFrame:
    """The complete vectors of (vec_id, vector), many to a row."""

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            if len(np.unique(sizes)) > 1:
                raise ValueError(f"vectors of different lengths: {sorted(set(sizes.tolist()))}")
            if not len(sizes) or not sizes[0]:
                continue
            entries = batch.column("vector").flatten().to_numpy().reshape(len(sizes), -1)
            rows = max(1, BLOCK_BYTES // (8 * entries.shape[1]))
            for i in range(0, len(entries), rows):
                ids = batch.column("vec_id").slice(i, rows).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([entries.shape[1]], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                     pa.array([entries[i : i + rows].tobytes()], pa.binary())],
                    ["size", "ids", "entries"],
                )

    complete = vectors.where("vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return complete.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).mapInArrow(
        stack, "size int, ids array<long>, entries binary"
    )


def summed(blocks: DataFrame, size: int, per_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of the array that ``per_block`` makes of each."""
    zero = np.zeros_like(per_block(np.zeros((1, size), np.int64)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for batch in batches:
            for entries in batch.column("entries"):
                total += per_block(np.frombuffer(entries.as_buffer(), np.int64).reshape(-1, size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    kind = "long" if zero.dtype == np.int64 else "double"
    parts = blocks.select("entries").mapInArrow(add, f"place long, total {kind}")
    return np.array([r[1] for r in sorted(parts.groupBy("place").agg(F.sum("total")).collect())], zero.dtype)


@dataclass(frozen=True)
class Components:
    """Count and sums of the vectors; variances, components (a row each) and the variance of all entries together."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, entries: np.ndarray) -> np.ndarray:
        return (self.count * entries - self.sums) / self.count

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        return self.centred(entries) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def unit_apart(vector: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, float]:
    """``vector`` without its parts along the orthonormal rows of ``others``, at unit length, and its length before."""
    for _ in range(2):
        vector = vector - others.T @ (others @ vector)
    length = float(np.linalg.norm(vector))
    return vector / (length or 1.0), length


def bidiagonalised(products: Callable[[np.ndarray], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bidiagonal matrix of X, and the directions that belong to its columns, as rows.

    ``products(t)`` gives the squared length of X t, and then X transposed times X t.
    """
    draw = np.random.default_rng(0)
    matrix, right = np.zeros((size, size)), np.zeros((0, size))
    # Of each u: how X makes it from directions, and X transposed times u.
    made, back = np.zeros((0, size)), np.zeros((0, size))
    following, largest = unit_apart(draw.normal(size=size), right)[0], 0.0
    for step in range(size):
        right = np.vstack([right, following])
        mixed = following
        for _ in range(2):
            mixed = mixed - made.T @ (back @ mixed)
        square, *rest = products(mixed)
        length = float(np.sqrt(max(0.0, square)))
        largest = max(largest, length)
        # Without length, X maps the direction to earlier u alone.
        known = length > largest * NO_VARIANCE
        matrix[step, step] = length if known else 0.0
        made = np.vstack([made, mixed / length if known else np.zeros(size)])
        back = np.vstack([back, np.array(rest) / length if known else np.zeros(size)])
        if step + 1 < size:
            following, length = unit_apart(back[-1], right)
            if length <= largest * NO_VARIANCE:
                following, length = unit_apart(draw.normal(size=size), right)[0], 0.0
            matrix[step, step + 1] = length
    return matrix, right


def fit_components(blocks: DataFrame, most: int) -> Components | None:
    """The ``most`` components with the largest variance; none if there are no vectors."""
    sizes = [r["size"] for r in blocks.select("size").distinct().limit(2).collect()]
    if not sizes:
        return None
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(sizes)}")
    size = sizes[0]
    count, *sums = summed(blocks, size, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    start = Components(int(count), np.array(sums, np.int64), np.zeros(0), np.zeros((0, size)), 0.0)
    total = summed(blocks, size, lambda x: np.array([(start.centred(x) ** 2).sum()]))[0] / start.count

    def products(direction: np.ndarray) -> np.ndarray:
        def both(entries: np.ndarray) -> np.ndarray:
            rows = start.centred(entries)
            values = rows @ direction
            return np.concatenate([[values @ values], values @ rows])

        return summed(blocks, size, both)

    matrix, right = bidiagonalised(products, size)
    deviations, parts = np.linalg.svd(matrix)[1:]
    variances = deviations**2 / start.count
    kept = np.flatnonzero(variances > variances[0] * NO_VARIANCE)[:most] if total else np.zeros(0, np.int64)
    return Components(start.count, start.sums, variances[kept], (parts @ right)[kept], float(total))


def identity_error(blocks: DataFrame, fitted: Components) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, in any entry."""
    size, width = len(fitted.sums), len(fitted.variances)

    def moments(entries: np.ndarray) -> np.ndarray:
        made = fitted.whitened(entries)
        return np.concatenate([made.sum(axis=0), (made.T @ made).ravel()])

    sums = summed(blocks, size, moments) / fitted.count
    means, squares = sums[:width], sums[width:].reshape(width, width)
    return float(np.abs(squares - np.outer(means, means) - np.eye(width)).max(initial=0.0))


def whiten(vectors: DataFrame, most: int) -> DataFrame:
    """Every complete vector of (vec_id, vector) along the ``most`` strongest components.

    Returns a row per vector and component, numbered from 1 by falling variance: vec_id,
    component, n (the number of vectors), deviation (the squared distance from the mean, times
    n squared), whitened, explained (the component's share of all variance) and identity_error
    (see there, one value).
    """
    blocks = saved(blocks_of(vectors), "vectors")
    fitted = fit_components(blocks, most)
    width = len(fitted.variances) if fitted else 0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, raw in zip(batch.column("ids"), batch.column("entries")):
                entries = np.frombuffer(raw.as_buffer(), np.int64).reshape(-1, len(fitted.sums))
                apart = fitted.count * entries - fitted.sums
                if (apart.astype(np.float64) ** 2).sum(axis=1).max() >= 2.0**63:
                    raise OverflowError("a vector's scaled distance from the mean exceeds a bigint")
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(pa.array(np.repeat(np.arange(len(entries)), width))),
                     pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(entries))),
                     pa.array(np.repeat((apart**2).sum(axis=1), width)),
                     pa.array(fitted.whitened(entries).ravel())],
                    ["vec_id", "component", "deviation", "whitened"],
                )

    made = (blocks if width else blocks.limit(0)).select("ids", "entries").mapInArrow(project, WHITENED)
    shares = (fitted.variances / fitted.total_variance).tolist() if width else [0.0]
    return made.select(
        "vec_id", "component", F.lit(fitted.count if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares))[F.col("component") - 1].alias("explained"),
        F.lit(identity_error(blocks, fitted) if width else 0.0).alias("identity_error"),
    )
