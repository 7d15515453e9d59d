"""Strict time parsing and epoch-aligned buckets.

Feed times arrive as text.  A text counts only when it has exactly the
documented layout and names a real calendar time; anything else becomes
null instead of failing the job.  Parsing appends an explicit ``+0000``
offset, so results never depend on the session time zone.  Buckets are
computed on epoch microseconds, so they are aligned to the UTC epoch for
any width and any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trade and candle event times: yyyy-MM-dd HH:mm:ss.ffffff (six fraction digits).
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Candle bounds: yyyy-MM-dd HH:mm:ss.
CANDLE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
CANDLE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MICROS_PER_DAY = 86_400_000_000


def _to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_utc(text: Column, pattern: str, fmt: str) -> Column:
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.when(text.rlike(pattern), parsed)


def parse_event_time(text: Column | str) -> Column:
    """Event-time text as a UTC instant, or null when the text is not valid."""
    return _strict_utc(_to_col(text), EVENT_TIME_PATTERN, EVENT_TIME_FORMAT)


def parse_candle_time(text: Column | str) -> Column:
    """Candle bound text (whole seconds) as a UTC instant, or null."""
    return _strict_utc(_to_col(text), CANDLE_TIME_PATTERN, CANDLE_TIME_FORMAT)


def wall_clock_to_utc(text: Column | str, source_tz: str) -> Column:
    """Event-time text read as wall-clock time of ``source_tz``, as a UTC instant.

    An ambiguous wall time (clock set back) takes the earlier instant; a
    wall time inside a gap (clock set forward) moves forward by the gap.
    """
    parsed = parse_event_time(text)
    if source_tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return parsed
    return F.to_utc_timestamp(parsed, source_tz)


def bucket_start(ts: Column | str, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket ``[start, start + width)`` holding ``ts``."""
    micros = F.unix_micros(_to_col(ts))
    width = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(_to_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
