"""Fixed schemas of every dataset the engine reads or writes.

Reading with an explicit schema (never inferring from file footers) keeps
the plan stable as files are added, and lets Spark prune columns and push
filters without listing every footer first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "BINARY": BinaryType(),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE"`` pairs of simple types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Stored feeds, as decoded messages are appended to the lake.
LAKE_TRADES = columns(
    "event_time STRING, symbol STRING, side STRING, price DOUBLE, quantity DOUBLE, trade_id STRING"
)
LAKE_KLINES = columns(
    "event_time STRING, symbol STRING, interval STRING, open_time STRING, close_time STRING, "
    "open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, volume DOUBLE, trade_count INT, "
    "is_closed BOOLEAN"
)
LAKE_QUOTES = columns(
    "symbol STRING, update_id STRING, bid_price DOUBLE, bid_qty DOUBLE, ask_price DOUBLE, "
    "ask_qty DOUBLE, event_time TIMESTAMP"
)

# Broker messages: the JSON value of one topic record, by feed.
TRADE_MESSAGE = LAKE_TRADES
KLINE_MESSAGE = LAKE_KLINES
QUOTE_MESSAGE = columns(
    "symbol STRING, update_id STRING, bid_price DOUBLE, bid_qty DOUBLE, ask_price DOUBLE, ask_qty DOUBLE"
)

# Broker records with the columns a Kafka source delivers.
TOPIC_RECORDS = columns(
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT"
)

# Raw socket frames and configured subscriptions.
WS_FRAMES = columns("recv_time TIMESTAMP, conn_id BIGINT, frame STRING")
SUBSCRIPTIONS = columns(
    "symbol STRING, kline_interval STRING, active BOOLEAN, added_at TIMESTAMP"
)

# Serving tables.
FACT_TRADES = columns(
    "symbol STRING, event_time TIMESTAMP, trade_id BIGINT, price DOUBLE, quantity DOUBLE, side STRING"
)
TRADE_BARS = columns(
    "symbol STRING, time TIMESTAMP, volume DOUBLE, vwap DOUBLE, trade_count BIGINT, "
    "buy_volume DOUBLE, sell_volume DOUBLE"
)
OHLCV_BARS = columns(
    "symbol STRING, time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
)
SPREAD_BARS = columns("symbol STRING, time TIMESTAMP, avg_spread DOUBLE")
VERSIONED_TRADE_BARS = columns(
    "symbol STRING, time TIMESTAMP, volume DOUBLE, vwap DOUBLE, trade_count BIGINT, "
    "buy_volume DOUBLE, sell_volume DOUBLE, _version BIGINT"
)

# Table name -> schema, for the tables a deployment keeps side by side.
TABLES = {
    "lake_trades": LAKE_TRADES,
    "lake_klines": LAKE_KLINES,
    "busy_klines": LAKE_KLINES,
    "lake_quotes": LAKE_QUOTES,
    "topic_records": TOPIC_RECORDS,
    "ws_frames": WS_FRAMES,
    "relay_frames": WS_FRAMES,
    "subscriptions": SUBSCRIPTIONS,
    "bar_upserts": VERSIONED_TRADE_BARS,
}

# Keys of the serving tables.
FACT_KEY = ("symbol", "trade_id")
BAR_KEY = ("symbol", "time")

# Topic names, by feed.
TOPIC_TRADES = "feed.trades"
TOPIC_KLINES = "feed.klines"
TOPIC_QUOTES = "feed.bookticker"
