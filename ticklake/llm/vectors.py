"""Embedding columns: which vectors are usable, and their integer form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components become integers in steps of 1 / SCALE.
SCALE = 256


def finite(vector: Column) -> Column:
    """True where a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def integers(vector: Column) -> Column:
    """floor(256 * x) for every component x, as longs; what doesn't fit becomes the nearest long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usual_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have (the greatest of equally frequent ones); 0 for an empty table."""
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return 0 if most is None else most["length"]
