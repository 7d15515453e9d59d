"""Whiten embeddings: project them on their main directions, each with variance one.

The model is fitted to every distinct vector once, so that copies don't pull the
directions towards themselves.  Spark gathers the sums and the covariance in two
passes; only matrices of dimensions x dimensions reach the driver, where
``eigen`` finds the largest components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm import eigen
from ticklake.llm.staging import staged


class Whitening(NamedTuple):
    """A fitted model.  ``n`` vectors with ``sums`` by dimension; one column of ``directions`` for each of ``values``."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    total: float


def _matrix(batch: pa.RecordBatch | pa.Array, dimensions: int) -> np.ndarray:
    column = batch.column(0) if isinstance(batch, pa.RecordBatch) else batch
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(fit: DataFrame, dimensions: int) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum in each dimension.  High and low halves are added apart, so nothing overflows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(dimensions, np.int64), np.zeros(dimensions, np.int64)
        for batch in batches:
            x = _matrix(batch, dimensions)
            n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(dimensions), "n": np.full(dimensions, n), "high": high, "low": low})

    parts = fit.mapInArrow(partial, "i long, n long, high long, low long").groupBy("i")
    rows = parts.agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]).orderBy("i").collect()
    return int(rows[0]["n"]), [(int(r["high"]) << 32) + int(r["low"]) for r in rows]


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x minus the mean, rounded once."""
    whole = np.array([s // n for s in sums], dtype=np.int64)
    rest = np.array([s % n / n for s in sums])
    return (x - whole) - rest


def _covariance(fit: DataFrame, n: int, sums: list[int], turn: np.ndarray) -> np.ndarray:
    """Covariance of the fit list, centred and then multiplied by ``turn``.

    Every task sends one matrix, row by row, and rows are added up on Spark.
    """
    dimensions, width = turn.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            z = _centred(_matrix(batch, dimensions), n, sums) @ turn
            total += z.T @ z
        yield pa.RecordBatch.from_pydict({"i": np.arange(width), "row": [r.tobytes() for r in total]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(row.as_py()) for batch in batches for row in batch.column("row"))
        yield pa.RecordBatch.from_pydict({"i": pa.array([key[0].as_py()]), "row": [total.tobytes()]})

    rows = fit.mapInArrow(partial, "i long, row binary").groupBy("i").applyInArrow(add, "i long, row binary")
    return np.array([np.frombuffer(r["row"]) for r in sorted(rows.collect())]) / n


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, float]:
    """The model of a table of integer vectors, all of one length, and its error.

    vectors: one column, array<long>.  The error is the largest difference
    between the covariance of the whitened fit list, measured anew, and the
    identity.  A table without rows, or with equal ones only, gives a model
    without components, and an error of 0.
    """
    distinct = staged(vectors.distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None or not first[0]:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    dimensions = len(first[0])
    n, sums = _sums(distinct, dimensions)
    covariance = _covariance(distinct, n, sums, np.eye(dimensions))
    values, directions = eigen.largest(covariance, components)
    error = 0.0
    if len(values):
        error = float(np.abs(_covariance(distinct, n, sums, directions / np.sqrt(values)) - np.eye(len(values))).max())
    return Whitening(n, sums, values, directions, float(np.trace(covariance))), error


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Squared length of n * x - sums for each row of x, exact; None where it exceeds a long."""
    limit = (2**63 - 1) // max(1, x.shape[1])
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) * n + max(map(abs, sums), default=0)
    whole = x.astype(object if largest**2 > limit else np.int64)
    squares = ((whole * n - np.array(sums, dtype=whole.dtype)) ** 2).sum(axis=1).tolist()
    return [s if s < 2**63 else None for s in squares]


def whitener(model: Whitening) -> Callable[[Column], Column]:
    """A function of integer vectors: deviation (long) and whitened (one double for each component).

    deviation: squared distance from the mean times n squared, exact, null
    where it exceeds a long.  whitened: the centred vector along every
    direction, divided by the standard deviation there.
    """
    scaled = model.directions / np.sqrt(model.values)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            x = _matrix(vectors, len(model.sums))
            white = _centred(x, model.n, model.sums) @ scaled
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.StructArray.from_arrays(
                [pa.array(_deviation(x, model.n, model.sums), pa.int64()), pa.ListArray.from_arrays(offsets, white.reshape(-1))],
                names=["deviation", "whitened"],
            )

    return F.arrow_udf(apply, "deviation long, whitened array<double>")
