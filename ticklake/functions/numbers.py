"""JSON rules: numbers that the exchange quotes as text, and texts that are one object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number syntax: optional minus, integer part without leading zeros,
# optional fraction, optional exponent.
JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def json_decimal_text(text: Column) -> Column:
    """True when ``text`` spells a JSON number (so 'NaN', '' and ' 1' do not)."""
    return text.rlike(JSON_NUMBER_PATTERN)


def enclosed(text: Column) -> Column:
    """``text`` parsed as the only element of the array ``v`` of an object; null if it is no JSON.

    The parser stops at the end of the first value, so text after it would
    pass.  Enclosed, whatever follows the value must fit the array.
    """
    return F.try_parse_json(F.concat(F.lit('{"v":['), text, F.lit("]}")))


def one_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else.

    Text that closes the enclosing array and object itself could still hide
    something after them, so such texts are parsed once more in another frame.
    """
    whole = enclosed(text)
    first = F.schema_of_variant(F.try_variant_get(whole, "$.v[0]", "variant"))
    alone = F.try_variant_get(whole, "$.v[1]", "variant").isNull()
    again = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(first.startswith("OBJECT") & alone & (~text.rlike(r"\]\s*\}") | again), F.lit(False))


def trimmed(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")
