"""Columns that are worked out once for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each computed once for each row.

    Spark moves filters below a projection by repeating its expressions in the
    filter.  For parsed JSON that means parsing again for every condition, and
    more code than the compiler takes.  Exploding an array of one row gives the
    same columns, and filters on them stay above it.
    """
    row = F.explode(F.array(F.struct(*columns))).alias("_computed")
    return df.withColumns(columns).select(*df.columns, row).select(*df.columns, "_computed.*")
