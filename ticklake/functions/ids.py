"""Strict parsing of exchange ids held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to nineteen ASCII digits, nothing else (no sign, space, exponent or point).
ID_PATTERN = r"\A[0-9]{1,19}\z"


def parse_id(text: Column | str) -> Column:
    """Id text as a signed 64-bit integer; null unless it is 1-19 digits that fit."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ID_PATTERN), c.try_cast("bigint"))


def id_rank(text: Column | str) -> Column:
    """Ordering key for ids read as numbers, with invalid ids lowest.

    Used as a tie-break: a valid id ranks by its value; null and invalid
    ids rank below every valid one.
    """
    return F.coalesce(parse_id(text), F.lit(-1).cast("bigint"))
