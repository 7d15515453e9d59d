"""Trade bars: volume, VWAP, trade count and buy/sell volume per time bucket.

Bars are hash aggregates on (symbol, bucket start); Spark computes partial
sums on the map side, so a hot symbol costs no more than its row count.
Buckets are epoch-aligned ``[start, start + width)`` and labelled by their
start; empty buckets give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import bucket_start
from ticklake.sqltext import with_ctes
from ticklake.operators.trades import FACT_COLUMNS, FACTS_FROM_TYPED_SQL, TYPED_TRADES_SQL

BAR_COLUMNS = ["symbol", "time", "volume", "vwap", "trade_count", "buy_volume", "sell_volume"]
MINUTE = 60
HOUR = 3600


def trade_bar_aggregates(facts: DataFrame, width_seconds: int = MINUTE) -> DataFrame:
    """Per (symbol, bucket): the bar columns plus ``notional`` = sum(price * quantity)."""
    q = F.col("quantity")
    return (
        facts.withColumn("time", bucket_start("event_time", width_seconds))
        .groupBy("symbol", "time")
        .agg(
            F.sum(q).alias("volume"),
            F.sum(F.col("price") * q).alias("notional"),
            F.count(F.lit(1)).alias("trade_count"),
            F.sum(F.when(F.col("side") == "BUY", q).otherwise(F.lit(0.0))).alias("buy_volume"),
            F.sum(F.when(F.col("side") == "SELL", q).otherwise(F.lit(0.0))).alias("sell_volume"),
        )
    )


def finish_bars(aggregates: DataFrame) -> DataFrame:
    """Bar columns from ``trade_bar_aggregates``; VWAP is null when volume is 0."""
    return aggregates.select(
        "symbol",
        "time",
        "volume",
        F.try_divide("notional", "volume").alias("vwap"),
        "trade_count",
        "buy_volume",
        "sell_volume",
    )


def trade_bars(facts: DataFrame, width_seconds: int = MINUTE) -> DataFrame:
    """Trade bars of ``width_seconds`` from fact rows."""
    return finish_bars(trade_bar_aggregates(facts, width_seconds))


def ohlcv_from_trades(facts: DataFrame, width_seconds: int = MINUTE) -> DataFrame:
    """Open, high, low, close and volume per (symbol, bucket) computed from facts.

    Open is the price of the earliest fact (ties to the smallest id), close
    the price of the latest (ties to the greatest id).
    """
    ordered = F.struct("event_time", "trade_id", "price")
    return (
        facts.withColumn("time", bucket_start("event_time", width_seconds))
        .groupBy("symbol", "time")
        .agg(
            F.min(ordered).alias("first"),
            F.max(ordered).alias("last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("quantity").alias("volume"),
        )
        .select(
            "symbol",
            "time",
            F.col("first.price").alias("open"),
            "high",
            "low",
            F.col("last.price").alias("close"),
            "volume",
        )
    )


def bar_changes(facts: DataFrame, incoming: DataFrame, width_seconds: int = MINUTE) -> DataFrame:
    """Bars whose facts differ once ``incoming`` facts merge into ``facts``.

    ``change`` is ``added``, ``changed`` or ``removed``; a removed bar has
    ``trade_count`` 0 and no other values.  An earlier copy of a known trade
    can move it to another bar, and then both are listed.  Only the facts of
    the affected bars are aggregated again.
    """
    values = F.struct("event_time", "price", "quantity", "side")
    differing = (
        incoming.select("symbol", "trade_id", values.alias("new"))
        .join(facts.select("symbol", "trade_id", values.alias("old")), ["symbol", "trade_id"], "left")
        .withColumn("now", F.least("old", "new"))
        .filter(~F.col("old").eqNullSafe(F.col("now")))
        .checkpoint()
    )
    times = F.array(*[bucket_start(F.col(f"{side}.event_time"), width_seconds) for side in ("old", "now")])
    affected = differing.select("symbol", F.explode(times).alias("time")).filter("time IS NOT NULL").distinct()
    before = facts.withColumn("time", bucket_start("event_time", width_seconds)).join(affected, ["symbol", "time"], "left_semi")
    after = (
        before.join(differing, ["symbol", "trade_id"], "left_anti")
        .select(*FACT_COLUMNS)
        .unionByName(differing.select("symbol", "trade_id", "now.*"))
    )
    held = before.select("symbol", "time").distinct().withColumn("held", F.lit(True))
    change = F.when(F.col("trade_count").isNull(), "removed").when(F.col("held").isNull(), "added").otherwise("changed")
    return (
        affected.join(trade_bars(after, width_seconds), ["symbol", "time"], "left")
        .join(held, ["symbol", "time"], "left")
        .select(
            "symbol", "time", change.alias("change"), "volume", "vwap",
            F.coalesce("trade_count", F.lit(0)).cast("bigint").alias("trade_count"), "buy_volume", "sell_volume",
        )
    )


def rolling_vwap(facts: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Trailing VWAP over ``window_minutes`` one-minute buckets, at each bar.

    At bar time t the window holds facts with t - (window - 1) min <=
    event_time < t + 1 min, i.e. the minute bars from t - (window - 1) min
    to t.  Each minute bar is copied forward to the ``window_minutes``
    bars it contributes to and the copies are summed per target bar: one
    hash aggregate on (symbol, time) instead of a per-symbol sort, so a
    hot symbol spreads over many tasks.  Targets without a bar of their
    own are dropped.
    """
    minute_bars = trade_bar_aggregates(facts, MINUTE).select("symbol", "time", "volume", "notional")
    offsets = F.sequence(F.lit(0), F.lit(window_minutes - 1))
    spread = minute_bars.select(
        "symbol",
        "volume",
        "notional",
        F.col("time").alias("source_time"),
        F.explode(offsets).alias("k"),
    ).select(
        "symbol",
        "volume",
        "notional",
        (F.col("k") == 0).alias("anchor"),
        F.timestamp_micros(F.unix_micros("source_time") + F.col("k") * F.lit(60_000_000)).alias("time"),
    )
    return (
        spread.groupBy("symbol", "time")
        .agg(
            F.sum("volume").alias("rolling_volume"),
            F.sum("notional").alias("rolling_notional"),
            F.max("anchor").alias("has_bar"),
        )
        .filter("has_bar")
        .select(
            "symbol",
            "time",
            "rolling_volume",
            F.try_divide("rolling_notional", "rolling_volume").alias("rolling_vwap"),
        )
    )


# Reference statements (DuckDB).

def trade_bars_sql(width: str) -> str:
    """Trade bars over the fact table, bucketed with DuckDB ``date_trunc(width)``."""
    return f"""
SELECT symbol, date_trunc('{width}', event_time) AS time,
       sum(quantity) AS volume,
       CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END AS vwap,
       count(*) AS trade_count,
       coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0.0) AS buy_volume,
       coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0.0) AS sell_volume
FROM facts GROUP BY 1, 2
"""


FACT_CTES = (("typed", TYPED_TRADES_SQL), ("facts", FACTS_FROM_TYPED_SQL))

TRADE_BARS_SQL = with_ctes(*FACT_CTES, final=trade_bars_sql("minute"))
TRADE_BARS_HOURLY_SQL = with_ctes(*FACT_CTES, final=trade_bars_sql("hour"))
BAR_CTES = FACT_CTES + (("bars", trade_bars_sql("minute")),)

OHLCV_FROM_TRADES_SQL = with_ctes(
    *FACT_CTES,
    final="""
SELECT symbol, date_trunc('minute', event_time) AS time,
       arg_min(price, (event_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, trade_id)) AS close, sum(quantity) AS volume
FROM facts GROUP BY 1, 2
""",
)

ROLLING_VWAP_15M_SQL = with_ctes(
    *BAR_CTES,
    final="""
SELECT b.symbol, b.time, sum(f.quantity) AS rolling_volume,
       CASE WHEN sum(f.quantity) = 0 THEN NULL ELSE sum(f.price * f.quantity) / sum(f.quantity) END AS rolling_vwap
FROM bars b JOIN facts f
  ON f.symbol = b.symbol AND f.event_time >= b.time - INTERVAL 14 MINUTE
 AND f.event_time < b.time + INTERVAL 1 MINUTE
GROUP BY 1, 2
""",
)
