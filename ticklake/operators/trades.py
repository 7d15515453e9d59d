"""Typing, validation, cutoff and deduplication of stored trades.

Stored trades keep the text the exchange sent (time text, id text).  The
fact table needs typed, complete, unique rows: one per (symbol, trade_id).
Deduplication is an aggregate on that key whose winner is the smallest
(event_time, price, quantity, side) tuple, so the result does not depend
on row order, on how rows fall into files or micro-batches, or on how
often a batch was replayed -- and Spark combines duplicates map-side
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import parse_event_time, parse_id, wall_clock_to_utc
from ticklake.sqltext import with_ctes

FACT_COLUMNS = ["symbol", "event_time", "trade_id", "price", "quantity", "side"]
LAKE_TRADE_COLUMNS = ["event_time", "symbol", "side", "price", "quantity", "trade_id"]


def type_trades(lake_trades: DataFrame) -> DataFrame:
    """Parse time text to an instant and id text to a long; keep six columns.

    Invalid or null text gives null; no row is dropped here.
    """
    return lake_trades.select(
        "symbol",
        parse_event_time("event_time").alias("event_time"),
        parse_id("trade_id").alias("trade_id"),
        "price",
        "quantity",
        "side",
    )


def normalize_utc(lake_trades: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Like ``type_trades``, reading time text as wall-clock time of ``source_tz``."""
    return lake_trades.select(
        "symbol",
        wall_clock_to_utc("event_time", source_tz).alias("event_time"),
        parse_id("trade_id").alias("trade_id"),
        "price",
        "quantity",
        "side",
    )


def since_cutoff(typed_trades: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Typed trades with ``event_time >= cutoff``; no cutoff keeps every timed row."""
    if cutoff is None:
        return typed_trades.filter(F.col("event_time").isNotNull())
    return typed_trades.filter(F.col("event_time") >= F.lit(cutoff))


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null among ``columns`` (default: all)."""
    return df.dropna(how="any", subset=columns)


def earliest_per_key(typed_trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id): earliest time, then lowest price, quantity, side.

    Expects complete rows.  ``min`` over a struct compares field by field,
    which is exactly the tie-break order, and is associative, so partial
    aggregation before the shuffle is safe.
    """
    winner = F.min(F.struct("event_time", "price", "quantity", "side")).alias("w")
    return typed_trades.groupBy("symbol", "trade_id").agg(winner).select(
        "symbol",
        F.col("w.event_time").alias("event_time"),
        "trade_id",
        F.col("w.price").alias("price"),
        F.col("w.quantity").alias("quantity"),
        F.col("w.side").alias("side"),
    )


def fact_trades(typed_trades: DataFrame) -> DataFrame:
    """The trade fact table: complete typed rows, one per (symbol, trade_id)."""
    return earliest_per_key(complete_rows(typed_trades.select(*FACT_COLUMNS)))


def facts_from_lake(lake_trades: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Fact rows from stored trades, optionally only those at or after ``cutoff``."""
    typed = type_trades(lake_trades)
    if cutoff is not None:
        typed = since_cutoff(typed, cutoff)
    return fact_trades(typed)


# Reasons a stored trade cannot become a fact, in the order they are checked.
REJECT_REASONS = (
    "null_symbol",
    "bad_event_time",
    "bad_trade_id",
    "null_price",
    "null_quantity",
    "null_side",
)


def reject_reason() -> Column:
    """The first rule a stored trade breaks, or null when it passes."""
    return (
        F.when(F.col("symbol").isNull(), "null_symbol")
        .when(parse_event_time("event_time").isNull(), "bad_event_time")
        .when(parse_id("trade_id").isNull(), "bad_trade_id")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("quantity").isNull(), "null_quantity")
        .when(F.col("side").isNull(), "null_side")
    )


# Reference statements (DuckDB) over the stored tables.

TYPED_TRADES_SQL = r"""
SELECT symbol,
       CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f') END AS event_time,
       CASE WHEN regexp_full_match(trade_id, '[0-9]{1,19}') THEN TRY_CAST(trade_id AS BIGINT) END AS trade_id,
       price, quantity, side
FROM lake_trades
"""

FACTS_FROM_TYPED_SQL = """
SELECT symbol, event_time, trade_id, price, quantity, side
FROM typed
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND trade_id IS NOT NULL
  AND price IS NOT NULL AND quantity IS NOT NULL AND side IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id
                           ORDER BY event_time, price, quantity, side) = 1
"""

FACT_TRADES_SQL = with_ctes(("typed", TYPED_TRADES_SQL), final=FACTS_FROM_TYPED_SQL)

SINCE_CUTOFF_SQL = with_ctes(
    ("typed", TYPED_TRADES_SQL),
    final="SELECT * FROM typed WHERE event_time >= TIMESTAMP '2024-03-07 12:00:00'",
)

NORMALIZE_UTC_BANGKOK_SQL = with_ctes(
    ("typed", TYPED_TRADES_SQL),
    final="""
SELECT symbol,
       CAST(timezone('UTC', timezone('Asia/Bangkok', event_time)) AS TIMESTAMP) AS event_time,
       trade_id, price, quantity, side
FROM typed
""",
)

CHECKED_LAKE_TRADES_SQL = with_ctes(
    ("typed", r"""
SELECT *,
       CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f') END AS ts,
       CASE WHEN regexp_full_match(trade_id, '[0-9]{1,19}') THEN TRY_CAST(trade_id AS BIGINT) END AS tid
FROM lake_trades
"""),
    final="""
SELECT event_time, symbol, side, price, quantity, trade_id,
            CASE WHEN symbol IS NULL THEN 'null_symbol'
                 WHEN ts IS NULL THEN 'bad_event_time'
                 WHEN tid IS NULL THEN 'bad_trade_id'
                 WHEN price IS NULL THEN 'null_price'
                 WHEN quantity IS NULL THEN 'null_quantity'
                 WHEN side IS NULL THEN 'null_side' END AS reason
FROM typed
""",
)
VALIDATE_LAKE_TRADES_SQL = f"SELECT * FROM ({CHECKED_LAKE_TRADES_SQL}) WHERE reason IS NOT NULL"
