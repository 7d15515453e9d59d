"""Dashboard panels over the serving tables.

A selection is a set of symbols (matched exactly) and a time range
inclusive at both ends.  Panels take the bar or fact DataFrame as input,
so they run the same over stored serving tables (where the symbol and
date predicates prune partitions) or over bars derived on the fly.
``now()`` of the dashboard is the explicit ``as_of`` argument.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.bars import BAR_CTES, FACT_CTES
from ticklake.operators.candles import OHLCV_BARS_SQL
from ticklake.operators.quotes import SPREAD_BARS_SQL
from ticklake.sqltext import with_ctes

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Selection:
    """Symbols and an inclusive time range chosen on the dashboard."""

    symbols: tuple[str, ...]
    start: dt.datetime
    end: dt.datetime


# The standing selection the dashboard opens with, and its clock for the
# "today" and "last N minutes" panels.
DEFAULT_SELECTION = Selection(
    symbols=("VAPOFUSDT", "BYMOUSDT"),
    start=dt.datetime(2024, 3, 5, 0, 0, 0, tzinfo=UTC),
    end=dt.datetime(2024, 3, 5, 6, 0, 0, tzinfo=UTC),
)
DEFAULT_SYMBOL = "VAPOFUSDT"
DEFAULT_AS_OF = dt.datetime(2024, 3, 10, 23, 59, 59, tzinfo=UTC)


def _in_selection(df: DataFrame, sel: Selection, time_col: str = "time") -> DataFrame:
    t = F.col(time_col)
    return df.filter(
        F.col("symbol").isin(list(sel.symbols)) & (t >= F.lit(sel.start)) & (t <= F.lit(sel.end))
    )


def candle_series(candle_bars: DataFrame, sel: Selection) -> DataFrame:
    """Price chart: candle bars of the selection in time order, labelled by symbol."""
    return _in_selection(candle_bars, sel).select(
        "symbol", "time", "open", "high", "low", "close", "volume"
    ).orderBy("time", "symbol")


def vwap_volume_series(trade_bars: DataFrame, sel: Selection) -> DataFrame:
    """VWAP with buy and sell volume per bar of the selection, in time order."""
    return _in_selection(trade_bars, sel).select(
        "symbol", "time", "vwap", "buy_volume", "sell_volume"
    ).orderBy("time", "symbol")


def buy_sell_series(trade_bars: DataFrame, sel: Selection) -> DataFrame:
    """Buy and sell volume per bar of the selection, in time order."""
    return _in_selection(trade_bars, sel).select(
        "symbol", "time", "buy_volume", "sell_volume"
    ).orderBy("time", "symbol")


def spread_series(spread_bars: DataFrame, sel: Selection) -> DataFrame:
    """Mean spread per bar of the selection, in time order."""
    return _in_selection(spread_bars, sel).select("symbol", "time", "avg_spread").orderBy(
        "time", "symbol"
    )


def total_volume(candle_bars: DataFrame, sel: Selection) -> DataFrame:
    """One row: candle volume summed over the selection (0.0 when empty)."""
    return _in_selection(candle_bars, sel).agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("Total_volume")
    )


def trade_count_in_range(facts: DataFrame, sel: Selection) -> DataFrame:
    """One row: number of facts of the selection, by event time (0 when empty)."""
    return _in_selection(facts, sel, "event_time").agg(F.count(F.lit(1)).alias("trades"))


def last_price(candle_bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """One row: close of the newest bar among ``symbols`` (ties to the greatest symbol)."""
    return (
        candle_bars.filter(F.col("symbol").isin(list(symbols)))
        .agg(F.max(F.struct("time", "symbol", "close")).alias("last"))
        .select(F.col("last.close").alias("price"))
    )


def list_symbols(candle_bars: DataFrame) -> DataFrame:
    """Distinct symbols with bars, sorted, for the symbol picker."""
    return candle_bars.select("symbol").distinct().orderBy("symbol")


def _day_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.date]:
    as_of_utc = as_of.astimezone(UTC)
    day = as_of_utc.date()
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC), day


def symbol_day_stats(facts: DataFrame, symbol: str, as_of: dt.datetime) -> DataFrame:
    """Trade count and plain mean price of one symbol for the UTC day of ``as_of``."""
    start, _ = _day_bounds(as_of)
    return (
        facts.filter(
            (F.col("symbol") == symbol)
            & (F.col("event_time") >= F.lit(start))
            & (F.col("event_time") <= F.lit(as_of))
        )
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trade_count"), F.avg("price").alias("avg_price"))
    )


def latest_bars(trade_bars: DataFrame, symbol: str, n: int = 10) -> DataFrame:
    """The ``n`` newest bars of one symbol, all columns, newest first (a top-k)."""
    return trade_bars.filter(F.col("symbol") == symbol).orderBy(F.col("time").desc()).limit(n)


def recent_vwap(
    trade_bars: DataFrame, symbol: str, as_of: dt.datetime, lookback: dt.timedelta
) -> DataFrame:
    """VWAP, volume and trade count of one symbol's bars in [as_of - lookback, as_of]."""
    return (
        trade_bars.filter(
            (F.col("symbol") == symbol)
            & (F.col("time") >= F.lit(as_of - lookback))
            & (F.col("time") <= F.lit(as_of))
        )
        .select("symbol", "time", "vwap", "volume", "trade_count")
        .orderBy(F.col("time").desc())
    )


def daily_summary(facts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per symbol, for the UTC day of ``as_of`` up to ``as_of``: count, range, mean, quantity."""
    start, day = _day_bounds(as_of)
    return (
        facts.filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") <= F.lit(as_of)))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("avg_price"),
            F.sum("quantity").alias("total_quantity"),
        )
        .select(
            "symbol",
            F.lit(day).alias("day"),
            "trade_count",
            "min_price",
            "max_price",
            "avg_price",
            "total_quantity",
        )
        .orderBy("symbol")
    )


def buy_sell_imbalance(
    trade_bars: DataFrame, symbols: Sequence[str], as_of: dt.datetime, lookback: dt.timedelta
) -> DataFrame:
    """Buy and sell volume and (buy - sell) / (buy + sell) per bar, newest first."""
    b, s = F.col("buy_volume"), F.col("sell_volume")
    return (
        trade_bars.filter(
            F.col("symbol").isin(list(symbols))
            & (F.col("time") >= F.lit(as_of - lookback))
            & (F.col("time") <= F.lit(as_of))
        )
        .select(
            "symbol",
            "time",
            "buy_volume",
            "sell_volume",
            F.try_divide(b - s, b + s).alias("imbalance_ratio"),
        )
        .orderBy(F.col("time").desc(), "symbol")
    )


def data_freshness(facts: DataFrame) -> DataFrame:
    """Latest event time per symbol, to spot stale feeds."""
    return facts.groupBy("symbol").agg(F.max("event_time").alias("latest"))



def combined_bars(trade_bars: DataFrame, candle_bars: DataFrame, spread_bars: DataFrame) -> DataFrame:
    """One row per (symbol, time) that any of the three bar tables holds; null where a table lacks it."""
    candles = candle_bars.select("symbol", "time", "open", "high", "low", "close", F.col("volume").alias("candle_volume"))
    trades = trade_bars.select("symbol", "time", "vwap", "trade_count", "buy_volume", "sell_volume")
    spreads = spread_bars.select("symbol", "time", "avg_spread")
    return candles.join(trades, ["symbol", "time"], "full").join(spreads, ["symbol", "time"], "full")


# Reference statements (DuckDB) for the standing selection.

_SEL = "symbol IN ('VAPOFUSDT', 'BYMOUSDT') AND {t} >= TIMESTAMP '2024-03-05 00:00:00' AND {t} <= TIMESTAMP '2024-03-05 06:00:00'"
_CANDLES = (("candles", OHLCV_BARS_SQL),)

CANDLE_SERIES_SQL = with_ctes(*_CANDLES, final=f"""
SELECT symbol, time, open, high, low, close, volume FROM candles WHERE {_SEL.format(t='time')} ORDER BY time, symbol
""")
VWAP_VOLUME_SERIES_SQL = with_ctes(*BAR_CTES, final=f"""
SELECT symbol, time, vwap, buy_volume, sell_volume FROM bars WHERE {_SEL.format(t='time')} ORDER BY time, symbol
""")
BUY_SELL_SERIES_SQL = with_ctes(*BAR_CTES, final=f"""
SELECT symbol, time, buy_volume, sell_volume FROM bars WHERE {_SEL.format(t='time')} ORDER BY time, symbol
""")
SPREAD_SERIES_SQL = with_ctes(("spreads", SPREAD_BARS_SQL), final=f"""
SELECT symbol, time, avg_spread FROM spreads WHERE {_SEL.format(t='time')} ORDER BY time, symbol
""")
TOTAL_VOLUME_SQL = with_ctes(*_CANDLES, final=f"""
SELECT coalesce(sum(volume), 0.0) AS Total_volume FROM candles WHERE {_SEL.format(t='time')}
""")
TRADE_COUNT_IN_RANGE_SQL = with_ctes(*FACT_CTES, final=f"""
SELECT count(*) AS trades FROM facts WHERE {_SEL.format(t='event_time')}
""")
LAST_PRICE_SQL = with_ctes(*_CANDLES, final="""
SELECT (SELECT close FROM candles WHERE symbol IN ('VAPOFUSDT', 'BYMOUSDT') ORDER BY time DESC, symbol DESC LIMIT 1) AS price
""")
LIST_SYMBOLS_SQL = with_ctes(*_CANDLES, final="SELECT DISTINCT symbol FROM candles ORDER BY symbol")
SYMBOL_DAY_STATS_SQL = with_ctes(*FACT_CTES, final="""
SELECT symbol, count(*) AS trade_count, avg(price) AS avg_price FROM facts
WHERE symbol = 'VAPOFUSDT' AND event_time >= TIMESTAMP '2024-03-10 00:00:00'
  AND event_time <= TIMESTAMP '2024-03-10 23:59:59'
GROUP BY symbol
""")
LATEST_BARS_SQL = with_ctes(*BAR_CTES, final="""
SELECT * FROM bars WHERE symbol = 'VAPOFUSDT' ORDER BY time DESC LIMIT 10
""")
RECENT_VWAP_SQL = with_ctes(*BAR_CTES, final="""
SELECT symbol, time, vwap, volume, trade_count FROM bars
WHERE symbol = 'VAPOFUSDT' AND time >= TIMESTAMP '2024-03-10 23:49:59' AND time <= TIMESTAMP '2024-03-10 23:59:59'
ORDER BY time DESC
""")
DAILY_SUMMARY_SQL = with_ctes(*FACT_CTES, final="""
SELECT symbol, DATE '2024-03-10' AS day, count(*) AS trade_count, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, sum(quantity) AS total_quantity
FROM facts WHERE event_time >= TIMESTAMP '2024-03-10 00:00:00' AND event_time <= TIMESTAMP '2024-03-10 23:59:59'
GROUP BY symbol ORDER BY symbol
""")
BUY_SELL_IMBALANCE_SQL = with_ctes(*BAR_CTES, final="""
SELECT symbol, time, buy_volume, sell_volume,
       CASE WHEN buy_volume + sell_volume = 0 THEN NULL
            ELSE (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance_ratio
FROM bars WHERE symbol IN ('VAPOFUSDT', 'BYMOUSDT')
  AND time >= TIMESTAMP '2024-03-10 22:59:59' AND time <= TIMESTAMP '2024-03-10 23:59:59'
ORDER BY time DESC, symbol
""")
DATA_FRESHNESS_SQL = with_ctes(*FACT_CTES, final="SELECT symbol, max(event_time) AS latest FROM facts GROUP BY symbol")


def panels(
    facts: DataFrame,
    trade_bars: DataFrame,
    candle_bars: DataFrame,
    spread_bars: DataFrame,
    sel: Selection,
    as_of: dt.datetime,
) -> dict[str, DataFrame]:
    """Every dashboard panel for one selection and clock, by panel name."""
    return {
        "candle_series": candle_series(candle_bars, sel),
        "vwap_volume_series": vwap_volume_series(trade_bars, sel),
        "buy_sell_series": buy_sell_series(trade_bars, sel),
        "spread_series": spread_series(spread_bars, sel),
        "total_volume": total_volume(candle_bars, sel),
        "trade_count_in_range": trade_count_in_range(facts, sel),
        "last_price": last_price(candle_bars, sel.symbols),
        "list_symbols": list_symbols(candle_bars),
        "buy_sell_imbalance": buy_sell_imbalance(trade_bars, sel.symbols, as_of, dt.timedelta(hours=1)),
    }


def refresh(panel_frames: dict[str, DataFrame], refreshes: int = 1, interval_seconds: float = 5.0) -> DataFrame:
    """Evaluate every panel ``refreshes`` times, ``interval_seconds`` apart, and return the last result.

    One row for each row of a panel: panel, place (from 0, in the panel's order)
    and content, a JSON object.  A refresh stores its result in the shared
    checkpoint folder, all panels at once, where a dashboard reads it.
    """
    parts = [
        rows.select(F.lit(name).alias("panel"), (F.row_number().over(Window.orderBy(F.lit(1))) - 1).alias("place"), F.to_json(F.struct("*")).alias("content"))
        for name, rows in panel_frames.items()
    ]
    for i in range(refreshes):
        if i:
            time.sleep(interval_seconds)
        shown = reduce(DataFrame.unionByName, parts).checkpoint()
    return shown
