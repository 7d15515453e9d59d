"""Column-expression helpers shared by every operator.

All helpers return ``Column`` expressions made of Spark built-ins, so they
stay inside whole-stage code generation and never call Python per row.
"""

from ticklake.functions.times import (
    bucket_start,
    parse_candle_time,
    parse_event_time,
    utc_date,
    wall_clock_to_utc,
)
from ticklake.functions.ids import parse_id, id_rank
from ticklake.functions.numbers import enclosed, json_decimal_text, one_json_object, trimmed
from ticklake.functions.once import with_computed

__all__ = [
    "bucket_start",
    "parse_candle_time",
    "parse_event_time",
    "utc_date",
    "wall_clock_to_utc",
    "parse_id",
    "id_rank",
    "enclosed",
    "json_decimal_text",
    "one_json_object",
    "trimmed",
    "with_computed",
]
