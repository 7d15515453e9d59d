"""Candle updates: closed-candle filter, one-minute candle bars, sanity checks.

Candle prices are copied from the feed, never recomputed from trades.  A
candle is sent as several unfinished updates and then a closed one,
sometimes twice; the bar keeps the latest closed update per (symbol,
minute), chosen by a ``max`` over an ordering struct so the choice is
order-independent and aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import parse_candle_time, parse_event_time

OHLCV_COLUMNS = ["symbol", "time", "open", "high", "low", "close", "volume"]


def closed_candles(lake_klines: DataFrame) -> DataFrame:
    """Only finished candle updates; a null flag counts as unfinished."""
    return lake_klines.filter(F.col("is_closed") == F.lit(True))


def latest_updates(lake_klines: DataFrame, interval: str = "1m") -> DataFrame:
    """The bars of ``ohlcv_bars``, with the event time and trade count of the update they come from."""
    rows = (
        closed_candles(lake_klines)
        .filter((F.col("interval") == F.lit(interval)) & F.col("symbol").isNotNull())
        .withColumn("time", parse_candle_time("open_time"))
        .filter(F.col("time").isNotNull())
    )
    order = [parse_event_time("event_time").alias("event_time"), "trade_count", "volume", "close", "high", "low", "open"]
    winner = F.max(F.struct(*order)).alias("w")
    return rows.groupBy("symbol", "time").agg(winner).select(*[
        c if c in ("symbol", "time") else F.col(f"w.{c}").alias(c) for c in [*OHLCV_COLUMNS, "event_time", "trade_count"]
    ])


def ohlcv_bars(lake_klines: DataFrame, interval: str = "1m") -> DataFrame:
    """One bar per (symbol, open time) from closed updates of ``interval``.

    The winning update has the latest event time (null or invalid counts
    as earliest); ties go to the greatest trade count, then volume,
    close, high, low and open.
    """
    return latest_updates(lake_klines, interval).select(*OHLCV_COLUMNS)


# Reasons a closed candle contradicts itself, in the order they are checked.
CANDLE_REASONS = (
    "null_price",
    "high_below_low",
    "high_below_body",
    "low_above_body",
    "negative_volume",
    "negative_count",
)


def candle_sanity_check(lake_klines: DataFrame) -> DataFrame:
    """Closed candle updates whose prices, volume or count contradict each other."""
    o, h, lo, c = (F.col(n) for n in ("open", "high", "low", "close"))
    reason = (
        F.when(o.isNull() | h.isNull() | lo.isNull() | c.isNull(), "null_price")
        .when(h < lo, "high_below_low")
        .when((h < o) | (h < c), "high_below_body")
        .when((lo > o) | (lo > c), "low_above_body")
        .when(F.col("volume").isNull() | (F.col("volume") < 0), "negative_volume")
        .when(F.col("trade_count").isNull() | (F.col("trade_count") < 0), "negative_count")
    )
    return (
        closed_candles(lake_klines)
        .select("symbol", "interval", "open_time", "event_time", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# Reference statements (DuckDB).

CLOSED_CANDLES_SQL = "SELECT * FROM lake_klines WHERE is_closed"

OHLCV_BARS_SQL = r"""
SELECT symbol, time, open, high, low, close, volume
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(open_time, '%Y-%m-%d %H:%M:%S') END AS time,
         CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f') END AS et
  FROM lake_klines
  WHERE is_closed AND interval = '1m' AND symbol IS NOT NULL
) WHERE time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, time
  ORDER BY et DESC NULLS LAST, trade_count DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1
"""

CANDLE_SANITY_CHECK_SQL = """
SELECT symbol, interval, open_time, event_time, reason FROM (
  SELECT *, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
    WHEN high < low THEN 'high_below_low'
    WHEN high < open OR high < close THEN 'high_below_body'
    WHEN low > open OR low > close THEN 'low_above_body'
    WHEN volume IS NULL OR volume < 0 THEN 'negative_volume'
    WHEN trade_count IS NULL OR trade_count < 0 THEN 'negative_count' END AS reason
  FROM lake_klines WHERE is_closed
) WHERE reason IS NOT NULL
"""
