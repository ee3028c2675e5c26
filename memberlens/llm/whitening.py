"""Whiten embeddings with the leading eigenvectors of their covariance, found by Chebyshev-filtered subspace iteration.

The covariance is never formed. A pass over the data multiplies it with a small
block of vectors: every task centres its part X and returns XᵀXQ. A Chebyshev
polynomial of the covariance, applied by such passes, keeps the directions
below the wanted ones small and lets the wanted ones grow; an orthonormal basis
and the small projected problem then give eigenvectors, until their residuals
certify them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.sources.workspace import store

SCALE = 256
#: Vectors iterated together, the wanted ones included.
BLOCK = 32
DEGREE = 12
#: Passes that bound the spectrum from below.
EDGE_STEPS = 10
#: Residual of an eigenvector, relative to the largest eigenvalue, that certifies it.
CERTIFIED = 2e-14
ROUNDS = 20
#: Eigenvalues below this part of the largest one count as zero.
NOTHING = 1e-12


def quantised(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the embedding in steps of 1/256; rows with NULL or non-finite entries are left out."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal length; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


class Covariance:
    """Products of the covariance of ``rows`` (``x``) with blocks of vectors, one distributed pass each."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
        self.width, self.passes = width or 0, 0
        sums = dict(rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
        self.sums = [sums.get(at, 0) for at in range(self.width)]
        self.mean = np.array([total / self.count for total in self.sums])

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``; partial products are added up by Spark, row by row."""
        mean, width, wide = self.mean, self.width, block.shape[1]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, wide))
            for batch in batches:
                centred = _matrix(batch.column("x"), width) - mean
                total += centred.T @ (centred @ block)
            row, column = np.indices(total.shape, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (row, column, total)], ["row", "column", "value"])

        self.passes += 1
        parts = self.rows.select("x").mapInArrow(multiply, "row int, column int, value double")
        out = np.zeros((width, wide))
        for row, column, value in parts.groupBy("row", "column").agg(F.sum("value")).collect():
            out[row, column] = value
        return out / self.count

    def total_variance(self) -> float:
        """The covariance's trace."""
        mean, width = self.mean, self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"value": [float(((_matrix(batch.column("x"), width) - mean) ** 2).sum())]})

        return self.rows.select("x").mapInArrow(add, "value double").agg(F.sum("value")).first()[0] / self.count


def _lowest(covariance: Covariance, start: np.ndarray, steps: int) -> float:
    """A bound below the spectrum from a few Lanczos steps: their smallest value less the last residual."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(steps):
        new = covariance.times(basis[-1][:, None])[:, 0]
        diagonal.append(float(new @ basis[-1]))
        for _ in range(2):
            new -= np.stack(basis, 1) @ (np.stack(basis) @ new)
        beside.append(float(np.linalg.norm(new)))
        if beside[-1] <= NOTHING * max(diagonal):
            break
        basis.append(new / beside[-1])
    inner = beside[: len(diagonal) - 1]
    return max(0.0, float(np.linalg.eigvalsh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))[0]) - beside[-1])


def _filtered(covariance: Covariance, block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small between ``low`` and ``high``, about 1 at ``top``."""
    centre, half = (high + low) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, block = block, (covariance.times(block) - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, block = block, (covariance.times(block) - centre * block) * (2 * after / half) - before * (scale * after)
        scale = after
    return block


def leading_eigenvectors(covariance: Covariance, count: int, size: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, their unit vectors as columns, and the covariance times those."""
    width = covariance.width
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, max(size, count)))))[0]
    low, last = None, np.inf
    for _ in range(ROUNDS):
        product = covariance.times(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        off = np.linalg.norm(product[:, :count] - block[:, :count] * values[:count], axis=0).max()
        if block.shape[1] == width or off <= CERTIFIED * values[0] or off >= last / 2 and off <= 1e3 * CERTIFIED * values[0]:
            break
        last = off
        if low is None:
            low = _lowest(covariance, block.sum(axis=1), min(EDGE_STEPS, width))
        if values[-1] <= low or values[-1] <= NOTHING * values[0]:
            low = 0.0
        high = max(float(values[-1]), NOTHING * float(values[0]))
        block = np.linalg.qr(_filtered(covariance, block, low, high, float(values[0])))[0]
    else:
        raise ArithmeticError(f"eigenvectors not certified after {covariance.passes} passes: residual {off / values[0]:.1e}")
    return values[:count], block[:, :count], product[:, :count]


SCHEMA = "vec_id long, component int, deviation long, whitened double"


def _projected(rows: DataFrame, covariance: Covariance, axes: np.ndarray) -> DataFrame:
    mean, count, width = covariance.mean, covariance.count, covariance.width
    sums = np.array(covariance.sums, dtype=object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            most = count * int(np.abs(x).max(initial=0)) + max(abs(int(s)) for s in sums)
            # Python's integers where 64 bits might not hold the exact sum.
            exact = x if most**2 * width < 2**63 else x.astype(object)
            deviation = ((count * exact - sums.astype(exact.dtype)) ** 2).sum(axis=1)
            whitened = (x - mean) @ axes
            many = axes.shape[1]
            ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), many)))
            number = pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x)))
            held = pa.array([int(d) if d < 2**63 else None for d in deviation], pa.int64()) if exact.dtype == object else pa.array(deviation)
            columns = [ids, number, held.take(pa.array(np.repeat(np.arange(len(x)), many))), pa.array(whitened.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    return rows.select("vec_id", "x").mapInArrow(project, SCHEMA)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """The leading whitened components of each embedding (``vec_id``, ``embedding``), one row per vector and component.

    Entries are rounded down to steps of 1/256 first. The covariance is that of
    the distinct vectors, so copies do not pull it. ``n`` counts them;
    ``deviation`` is the vector's exact squared distance from their mean in
    units of ``1/n``, NULL where 64 bits cannot hold it; ``whitened`` is its
    centred projection on the component over the component's standard
    deviation; ``explained`` is the component's share of all variance; and
    ``identity_error`` is how far the covariance of the whitened vectors is
    from the identity at most.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left
    out, and shorter vectors end in zeros. Components without variance are left
    out, so one distinct vector, like an empty table, gives no rows.
    """
    rows = quantised(embeddings)
    covariance = Covariance(store(rows.select("x").distinct(), "distinct-vectors"))
    labelled = lambda frame, explained, error: frame.select(
        "vec_id", "component", F.lit(covariance.count).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )
    total = covariance.total_variance() if covariance.count else 0.0
    if not total:
        nothing = embeddings.sparkSession.createDataFrame([], SCHEMA)
        return labelled(nothing, F.lit(0.0), 0.0)
    values, vectors, product = leading_eigenvectors(covariance, min(components, covariance.width))
    held = values > NOTHING * values[0]
    axes = vectors[:, held] / np.sqrt(values[held])
    error = float(np.abs(axes.T @ (product[:, held] / np.sqrt(values[held])) - np.eye(int(held.sum()))).max())
    shares = F.array(*(F.lit(float(value / total)) for value in values[held]))
    return labelled(_projected(rows, covariance, axes), F.get(shares, F.col("component") - 1), error)
