"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the stored tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table), runs the operators and returns the result
lazily; nothing is collected to the driver.  Parameters default to the
dashboard's standing selection and clock and can be overridden by
keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import session as _session
from ticklake.operators import analytics
from ticklake.operators import bars as bar_ops
from ticklake.operators import candles as candle_ops
from ticklake.operators import decode as decode_ops
from ticklake.operators import frames as frame_ops
from ticklake.operators import quarantine
from ticklake.operators import quotes as quote_ops
from ticklake.operators import tables as table_ops
from ticklake.operators import trades as trade_ops
from ticklake.plans import backfill as backfill_plan
from ticklake.plans import dashboard as panels
from ticklake.plans import trade_store
from ticklake.sources import warehouse
from ticklake.sqltext import with_ctes
from ticklake.sources.lake import read_table, scan_lake_feed as _scan, table_path

UTC = dt.timezone.utc


def _tables(spark: SparkSession, root: str, name: str) -> DataFrame:
    _session.configure(spark)
    return read_table(spark, root, name)


def lake_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows derived from the stored trades."""
    return trade_ops.fact_trades(trade_ops.type_trades(_tables(spark, root, "lake_trades")))


def lake_trade_bars(spark: SparkSession, root: str, width_seconds: int = 60) -> DataFrame:
    """Trade bars derived from the stored trades."""
    return bar_ops.trade_bars(lake_facts(spark, root), width_seconds)


def lake_candle_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candle bars derived from the stored candle updates."""
    return candle_ops.ohlcv_bars(_tables(spark, root, "lake_klines"))


def lake_spread_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute spread bars derived from the stored quotes."""
    return quote_ops.spread_bars(_tables(spark, root, "lake_quotes"))


# Typing, filters and deduplication.

def type_trades(spark: SparkSession, root: str) -> DataFrame:
    return trade_ops.type_trades(_tables(spark, root, "lake_trades"))


def normalize_utc(spark: SparkSession, root: str, source_tz: str = "Asia/Bangkok") -> DataFrame:
    return trade_ops.normalize_utc(_tables(spark, root, "lake_trades"), source_tz)


def since_cutoff(
    spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 3, 7, 12, 0, tzinfo=UTC)
) -> DataFrame:
    return trade_ops.since_cutoff(type_trades(spark, root), cutoff)


def fact_trades(spark: SparkSession, root: str) -> DataFrame:
    return lake_facts(spark, root)


def _checked_feeds(spark: SparkSession, root: str, feeds: tuple[str, ...], work: str) -> dict[str, DataFrame]:
    """Feeds written under ``work`` with the reason of each failing row, read back."""
    rules = {
        "trades": ("lake_trades", trade_ops.reject_reason()),
        "klines": ("lake_klines", quarantine.candle_reject_reason()),
        "quotes": ("lake_quotes", quarantine.quote_reject_reason()),
    }
    return {
        feed: quarantine.split_feed(_tables(spark, root, rules[feed][0]), rules[feed][1], f"{work}/{feed}") for feed in feeds
    }


def validate_lake_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades that can't become facts, set aside with their reason.

    The number of rows by reason is stored beside them, in ``trades-counts``.
    """
    work = _session.fresh_work_dir(spark, "validated")
    checked = _checked_feeds(spark, root, ("trades",), work)["trades"]
    quarantine.reason_counts(checked, "trades").coalesce(1).write.parquet(f"{work}/trades-counts")
    return quarantine.set_aside(checked)


def quarantine_lake_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Set failing rows of all three feeds aside, and count rows per feed and reason."""
    work = _session.fresh_work_dir(spark, "quarantine")
    counts = [quarantine.reason_counts(rows, feed) for feed, rows in
              _checked_feeds(spark, root, ("trades", "klines", "quotes"), work).items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def closed_candles(spark: SparkSession, root: str) -> DataFrame:
    return candle_ops.closed_candles(_tables(spark, root, "lake_klines"))


def ohlcv_bars(spark: SparkSession, root: str) -> DataFrame:
    return lake_candle_bars(spark, root)


def candle_sanity_check(spark: SparkSession, root: str) -> DataFrame:
    return candle_ops.candle_sanity_check(_tables(spark, root, "lake_klines"))


def quote_spread(spark: SparkSession, root: str) -> DataFrame:
    return quote_ops.quote_spread(_tables(spark, root, "lake_quotes"))


# Bars.

def trade_bars(spark: SparkSession, root: str) -> DataFrame:
    return lake_trade_bars(spark, root, bar_ops.MINUTE)


def trade_bars_hourly(spark: SparkSession, root: str) -> DataFrame:
    return lake_trade_bars(spark, root, bar_ops.HOUR)


def ohlcv_from_trades(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.ohlcv_from_trades(lake_facts(spark, root))


def rolling_vwap_15m(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.rolling_vwap(lake_facts(spark, root), 15)


def spread_bars(spark: SparkSession, root: str) -> DataFrame:
    return lake_spread_bars(spark, root)


def spread_bars_deduped(spark: SparkSession, root: str) -> DataFrame:
    return quote_ops.spread_bars_deduped(_tables(spark, root, "lake_quotes"))


def mid_price_bars(spark: SparkSession, root: str) -> DataFrame:
    return quote_ops.mid_price_bars(_tables(spark, root, "lake_quotes"))


def quote_imbalance_bars(spark: SparkSession, root: str) -> DataFrame:
    return quote_ops.quote_imbalance_bars(_tables(spark, root, "lake_quotes"))


def crossed_quote_report(spark: SparkSession, root: str) -> DataFrame:
    return quote_ops.crossed_quote_report(_tables(spark, root, "lake_quotes"))


def quote_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    return quote_ops.quote_sequence_check(_tables(spark, root, "lake_quotes"))


# Dashboard panels.
#
# Panels filter on bar keys.  Catalyst pushes the symbol predicate through
# the bar aggregates to the Parquet scan; the time predicate is on a
# derived bucket, so the jobs add an equivalent (or wider) predicate on
# the stored column, which Parquet row-group statistics can skip on.
# Panels over trades read stored facts and bars instead: deduplication keeps a
# trade's earliest copy, which may lie outside the range.


def _stored_trades(spark: SparkSession, root: str) -> trade_store.TradeStore:
    _session.configure(spark)
    return trade_store.open_store(spark, table_path(root, "lake_trades"))


def _selected_candles(spark: SparkSession, root: str, sel: panels.Selection) -> DataFrame:
    fmt = "%Y-%m-%d %H:%M:%S"
    start = sel.start.astimezone(UTC).replace(microsecond=0).strftime(fmt)
    end = sel.end.astimezone(UTC).strftime(fmt)
    klines = _tables(spark, root, "lake_klines").filter(
        F.col("symbol").isin(list(sel.symbols)) & (F.col("open_time") >= start) & (F.col("open_time") <= end)
    )
    return candle_ops.ohlcv_bars(klines)


def _selected_spreads(spark: SparkSession, root: str, sel: panels.Selection) -> DataFrame:
    quotes = _tables(spark, root, "lake_quotes").filter(
        F.col("symbol").isin(list(sel.symbols))
        & (F.col("event_time") >= F.lit(sel.start - dt.timedelta(minutes=1)))
        & (F.col("event_time") < F.lit(sel.end + dt.timedelta(minutes=1)))
    )
    return quote_ops.spread_bars(quotes)

def candle_series(spark: SparkSession, root: str, sel: panels.Selection = panels.DEFAULT_SELECTION) -> DataFrame:
    return panels.candle_series(_selected_candles(spark, root, sel), sel)


def vwap_volume_series(spark: SparkSession, root: str, sel: panels.Selection = panels.DEFAULT_SELECTION) -> DataFrame:
    return panels.vwap_volume_series(_stored_trades(spark, root).bars(sel.start, sel.end), sel)


def buy_sell_series(spark: SparkSession, root: str, sel: panels.Selection = panels.DEFAULT_SELECTION) -> DataFrame:
    return panels.buy_sell_series(_stored_trades(spark, root).bars(sel.start, sel.end), sel)


def spread_series(spark: SparkSession, root: str, sel: panels.Selection = panels.DEFAULT_SELECTION) -> DataFrame:
    return panels.spread_series(_selected_spreads(spark, root, sel), sel)


def total_volume(spark: SparkSession, root: str, sel: panels.Selection = panels.DEFAULT_SELECTION) -> DataFrame:
    return panels.total_volume(_selected_candles(spark, root, sel), sel)


def trade_count_in_range(spark: SparkSession, root: str, sel: panels.Selection = panels.DEFAULT_SELECTION) -> DataFrame:
    return panels.trade_count_in_range(_stored_trades(spark, root).facts(sel.start, sel.end), sel)


def last_price(spark: SparkSession, root: str, symbols: tuple[str, ...] = panels.DEFAULT_SELECTION.symbols) -> DataFrame:
    return panels.last_price(lake_candle_bars(spark, root), symbols)


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    return panels.list_symbols(lake_candle_bars(spark, root))


def symbol_day_stats(
    spark: SparkSession, root: str, symbol: str = panels.DEFAULT_SYMBOL, as_of: dt.datetime = panels.DEFAULT_AS_OF
) -> DataFrame:
    return panels.symbol_day_stats(_stored_trades(spark, root).facts(as_of, as_of), symbol, as_of)


def latest_bars(spark: SparkSession, root: str, symbol: str = panels.DEFAULT_SYMBOL, n: int = 10) -> DataFrame:
    return panels.latest_bars(lake_trade_bars(spark, root), symbol, n)


def recent_vwap(
    spark: SparkSession,
    root: str,
    symbol: str = panels.DEFAULT_SYMBOL,
    as_of: dt.datetime = panels.DEFAULT_AS_OF,
    lookback: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    return panels.recent_vwap(_stored_trades(spark, root).bars(as_of - lookback, as_of), symbol, as_of, lookback)


def daily_summary(spark: SparkSession, root: str, as_of: dt.datetime = panels.DEFAULT_AS_OF) -> DataFrame:
    return panels.daily_summary(_stored_trades(spark, root).facts(as_of, as_of), as_of)


def buy_sell_imbalance(
    spark: SparkSession,
    root: str,
    symbols: tuple[str, ...] = panels.DEFAULT_SELECTION.symbols,
    as_of: dt.datetime = panels.DEFAULT_AS_OF,
    lookback: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    return panels.buy_sell_imbalance(_stored_trades(spark, root).bars(as_of - lookback, as_of), symbols, as_of, lookback)


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return panels.data_freshness(lake_facts(spark, root))


# Socket frames.

def _routed(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    return frame_ops.route(_tables(spark, root, "ws_frames"), feed)


def unwrap_frames(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.unwrap_frames(_tables(spark, root, "ws_frames"))


def route_frames(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.route_frames(_tables(spark, root, "ws_frames"))


def route_relay_frames(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.route_frames(_tables(spark, root, "relay_frames"))


def normalize_trades(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.normalize_trades(_routed(spark, root, frame_ops.FEED_TRADE))


def normalize_candles(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.normalize_candles(_routed(spark, root, frame_ops.FEED_KLINE))


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.normalize_quotes(_routed(spark, root, frame_ops.FEED_QUOTE))


def select_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.select_subscriptions(_routed(spark, root), _tables(spark, root, "subscriptions"))


def frame_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.frame_quality_counts(_routed(spark, root))


def heavy_hitter_symbols(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.heavy_hitter_symbols(_routed(spark, root))


def frames_to_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Socket frames to one-minute trade bars: route, subscribe, normalise, dedup, aggregate."""
    kept = frame_ops.select_subscribed(_routed(spark, root, frame_ops.FEED_TRADE), _tables(spark, root, "subscriptions"))
    trades = frame_ops.normalize_trades(kept)
    return bar_ops.trade_bars(trade_ops.fact_trades(trades))


# Broker records.

def decode_records(spark: SparkSession, root: str) -> DataFrame:
    return decode_ops.decode_records(_tables(spark, root, "topic_records"))


def decode_with_record_time(spark: SparkSession, root: str) -> DataFrame:
    return decode_ops.decode_with_record_time(_tables(spark, root, "topic_records"))


def decode_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    return decode_ops.decode_failure_counts(_tables(spark, root, "topic_records"))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return decode_ops.duplicate_delivery_report(_tables(spark, root, "topic_records"))


def publish_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of all three feeds encoded as broker records."""
    trades = decode_ops.encode_records(_tables(spark, root, "lake_trades"), "trade")
    klines = decode_ops.encode_records(_tables(spark, root, "lake_klines"), "kline")
    quotes = _tables(spark, root, "lake_quotes")
    quote_cols = [c for c in quotes.columns if c != "event_time"]
    return trades.unionByName(klines).unionByName(decode_ops.encode_records(quotes, "bookTicker", quote_cols))


# Stored tables: scans, versioned reads, maintenance, upserts.

def _work_db(spark: SparkSession) -> str:
    return table_ops.work_database(spark, _session.checkpoint_root(spark))


def scan_lake_feed(spark: SparkSession, root: str) -> DataFrame:
    _session.configure(spark)
    return _scan(spark, table_path(root, "lake_trades"))


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    return table_ops.latest_by_key(_tables(spark, root, "bar_upserts"))


def _stored_bars(spark: SparkSession, root: str) -> str:
    """The versioned bar table, stored partitioned by date and symbol in a new catalog table."""
    table = table_ops.unique_table(_work_db(spark), "bar_upserts")
    rows = table_ops.with_partitions(_tables(spark, root, "bar_upserts"), "time")
    table_ops.create_table(rows, table, ["time", "_version"])
    return table


def _read_back(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return spark.table(table).select(*columns)


RETENTION_AS_OF = dt.datetime(2024, 4, 5, tzinfo=UTC)
RETENTION_TTL = dt.timedelta(days=30)


def compact_table(spark: SparkSession, root: str) -> DataFrame:
    table = _stored_bars(spark, root)
    table_ops.compact_table(spark, table)
    return _read_back(spark, table, _tables(spark, root, "bar_upserts").columns)


def apply_retention(
    spark: SparkSession, root: str, as_of: dt.datetime = RETENTION_AS_OF, ttl: dt.timedelta = RETENTION_TTL
) -> DataFrame:
    table = _stored_bars(spark, root)
    table_ops.apply_retention(spark, table, as_of, ttl)
    return _read_back(spark, table, _tables(spark, root, "bar_upserts").columns)


def daily_table_maintenance(
    spark: SparkSession, root: str, as_of: dt.datetime = RETENTION_AS_OF, ttl: dt.timedelta = RETENTION_TTL
) -> DataFrame:
    """Compaction, then retention, on one stored bar table."""
    table = _stored_bars(spark, root)
    table_ops.compact_table(spark, table)
    table_ops.apply_retention(spark, table, as_of, ttl)
    return _read_back(spark, table, _tables(spark, root, "bar_upserts").columns)


def serving_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Facts stored partitioned by date and symbol, each file ordered by the key, read back."""
    table = table_ops.unique_table(_work_db(spark), "fact_trades")
    table_ops.create_table(table_ops.with_partitions(lake_facts(spark, root), "event_time"), table,
                           ["event_time", "trade_id"])
    return spark.table(table).select(*trade_ops.FACT_COLUMNS, "date")


def _topic_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades decoded from the broker trade topic and typed like stored trades."""
    decoded = decode_ops.decode_records(_tables(spark, root, "topic_records"))
    return trade_ops.type_trades(decoded.select(*trade_ops.LAKE_TRADE_COLUMNS))


def merge_trades_into_facts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the broker's new trades into the fact table built from the lake.

    A trade's key doesn't tell its day, and new trades are of all symbols, so the
    facts are stored by day only.
    """
    table = table_ops.unique_table(_work_db(spark), "fact_trades")
    table_ops.create_table(table_ops.with_partitions(lake_facts(spark, root), "event_time", ("date",)), table,
                           ["symbol", "trade_id"])
    new_facts = trade_ops.fact_trades(_topic_trades(spark, root))
    table_ops.upsert(spark, table, new_facts, ("symbol", "trade_id"), "event_time", table_ops.earliest_fact)
    return spark.table(table).select(*trade_ops.FACT_COLUMNS)


def refresh_changed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored one-minute bars up to date with the broker's new trades, and list what changed.

    Added and changed bars are upserted, removed ones deleted; all other
    bars stay as they were.
    """
    facts = lake_facts(spark, root).checkpoint()
    table = table_ops.unique_table(_work_db(spark), "agg_trade_1m")
    table_ops.create_table(table_ops.with_partitions(bar_ops.trade_bars(facts), "time"), table, ["time"])
    changes = bar_ops.bar_changes(facts, trade_ops.fact_trades(_topic_trades(spark, root))).checkpoint()
    removed = F.col("change") == "removed"
    table_ops.upsert(spark, table, changes.filter(~removed).drop("change"), ("symbol", "time"), "time",
                     removed=changes.filter(removed))
    return changes


PANEL_START, PANEL_END = dt.datetime(2024, 3, 5, tzinfo=UTC), dt.datetime(2024, 3, 6, tzinfo=UTC)


def panels_from_stored_tables(
    spark: SparkSession, root: str, start: dt.datetime = PANEL_START, end: dt.datetime = PANEL_END,
    symbols: tuple[str, ...] | None = None,
) -> DataFrame:
    """Store the three one-minute tables, then answer a selection from the partitions it touches."""
    database = _work_db(spark)
    stored = []
    for name, rows in (("agg_trade_1m", lake_trade_bars(spark, root)), ("agg_ohlcv_1m", lake_candle_bars(spark, root)),
                       ("agg_spread_1m", lake_spread_bars(spark, root))):
        table = table_ops.unique_table(database, name)
        table_ops.create_table(table_ops.with_partitions(rows, "time"), table, ["time"])
        stored.append(spark.table(table).filter(table_ops.partition_filter(start, end, "time", symbols)))
    return panels.combined_bars(*stored)


BACKFILL_CUTOFF = dt.datetime(2024, 3, 7, 12, 0, 30, tzinfo=UTC)


def backfill_serving_tables(spark: SparkSession, root: str, cutoff: dt.datetime | None = BACKFILL_CUTOFF) -> DataFrame:
    """Rebuild and upsert all four serving tables."""
    target = backfill_plan.create_serving_tables(spark, _work_db(spark))
    backfill_plan.backfill(
        spark,
        _tables(spark, root, "lake_trades"),
        _tables(spark, root, "lake_klines"),
        _tables(spark, root, "lake_quotes"),
        cutoff,
        target,
    )
    return spark.table(target.trade_bars).select(*bar_ops.BAR_COLUMNS)


def warehouse_append(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Append the facts to a warehouse table over JDBC, in batches of 10,000 with 2 writers, and read back.

    Without ``url`` the warehouse is an in-memory database private to
    this Spark process.  The facts are stored first, so that only the writing
    is limited to 2 tasks, not the deduplication.
    """
    target = url or warehouse.private_database_url()
    table = "fact_trades"
    warehouse.append(lake_facts(spark, root).checkpoint(), target, table, batch_size=10_000, writers=2)
    return warehouse.read(spark, target, table).select(*trade_ops.FACT_COLUMNS)


# Reference statements (DuckDB) for the stored-table jobs.

SCAN_LAKE_FEED_SQL = "SELECT * FROM lake_trades"
SERVING_TABLE_WRITE_SQL = f"SELECT *, CAST(event_time AS DATE) AS date FROM ({trade_ops.FACT_TRADES_SQL})"
WAREHOUSE_APPEND_SQL = trade_ops.FACT_TRADES_SQL
MERGE_TRADES_INTO_FACTS_SQL = with_ctes(
    ("typed", f"""
{trade_ops.TYPED_TRADES_SQL}
UNION ALL
SELECT symbol,
       CASE WHEN regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{6}}')
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f') END AS event_time,
       CASE WHEN regexp_full_match(trade_id, '[0-9]{{1,19}}') THEN TRY_CAST(trade_id AS BIGINT) END AS trade_id,
       price, quantity, side
FROM ({decode_ops.DECODE_RECORDS_SQL})
"""),
    final=trade_ops.FACTS_FROM_TYPED_SQL,
)


REFRESH_CHANGED_BARS_SQL = with_ctes(
    ("old_facts", trade_ops.FACT_TRADES_SQL),
    ("facts", MERGE_TRADES_INTO_FACTS_SQL),
    ("bars", bar_ops.trade_bars_sql("minute")),
    ("held", "SELECT DISTINCT symbol, date_trunc('minute', event_time) AS time FROM old_facts"),
    ("affected", """
SELECT DISTINCT symbol, date_trunc('minute', event_time) AS time
FROM ((FROM old_facts EXCEPT FROM facts) UNION ALL (FROM facts EXCEPT FROM old_facts))
"""),
    final="""
SELECT a.symbol, a.time,
       CASE WHEN b.time IS NULL THEN 'removed' WHEN h.time IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.volume, b.vwap, coalesce(b.trade_count, 0) AS trade_count, b.buy_volume, b.sell_volume
FROM affected a LEFT JOIN bars b USING (symbol, time) LEFT JOIN held h USING (symbol, time)
""",
)
PANELS_FROM_STORED_TABLES_SQL = f"""
SELECT symbol, time, c.open, c.high, c.low, c.close, c.volume AS candle_volume,
       t.vwap, t.trade_count, t.buy_volume, t.sell_volume, s.avg_spread
FROM ({candle_ops.OHLCV_BARS_SQL}) c FULL JOIN ({bar_ops.TRADE_BARS_SQL}) t USING (symbol, time)
FULL JOIN ({quote_ops.SPREAD_BARS_SQL}) s USING (symbol, time)
WHERE time BETWEEN TIMESTAMP '2024-03-05 00:00:00' AND TIMESTAMP '2024-03-06 00:00:00'
"""
QUARANTINE_LAKE_FEEDS_SQL = f"""
SELECT 'trades' AS feed, reason, count(*) AS row_count FROM ({trade_ops.CHECKED_LAKE_TRADES_SQL}) GROUP BY ALL
UNION ALL
SELECT 'klines', CASE WHEN symbol IS NULL THEN 'null_symbol'
    WHEN NOT coalesce(regexp_full_match(open_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                      AND try_strptime(open_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_open_time'
    WHEN interval IS NULL THEN 'null_interval' WHEN is_closed IS NULL THEN 'null_is_closed'
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
    WHEN volume IS NULL THEN 'null_volume' END AS reason, count(*) FROM lake_klines GROUP BY ALL
UNION ALL
SELECT 'quotes', CASE WHEN symbol IS NULL THEN 'null_symbol'
    WHEN bid_price IS NULL OR ask_price IS NULL THEN 'null_price' END AS reason, count(*) FROM lake_quotes GROUP BY ALL
"""


# Analytics.

def _topic_trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Broker trade records decoded, with the record's timestamp, partition and offset."""
    records = _tables(spark, root, "topic_records")
    return decode_ops.decode_messages(records, "feed.trades", ("partition", "offset", "timestamp"))


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.minute_returns(lake_candle_bars(spark, root))


def minute_returns(spark: SparkSession, root: str) -> DataFrame:
    return _returns(spark, root)


def realized_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.realized_volatility_daily(_returns(spark, root))


def market_beta_daily(spark: SparkSession, root: str) -> DataFrame:
    """How closely each symbol followed the market on each day of the busy sessions."""
    bars = candle_ops.ohlcv_bars(_tables(spark, root, "busy_klines"))
    return analytics.market_beta_daily(analytics.minute_returns(bars))


def ewma_close(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    return analytics.ewma_close(lake_candle_bars(spark, root), alpha)


def volume_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.volume_profile(lake_facts(spark, root))


def intraday_volume_curve(spark: SparkSession, root: str) -> DataFrame:
    return analytics.intraday_volume_curve(lake_facts(spark, root))


def large_trade_alerts(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    return analytics.large_trade_alerts(lake_facts(spark, root), factor)


def activity_sessions(spark: SparkSession, root: str, gap_seconds: int = 300) -> DataFrame:
    return analytics.activity_sessions(lake_facts(spark, root), gap_seconds)


def top_symbols_by_volume(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return analytics.top_symbols_by_volume(lake_facts(spark, root), n)


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_trade_size_quantiles(lake_facts(spark, root))


def approx_distinct_trades(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_trades(_topic_trade_records(spark, root))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_lag_quantiles(_topic_trade_records(spark, root))


def trade_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trade_latency_stats(_topic_trade_records(spark, root))


def late_trades_behind_watermark(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_trades_behind_watermark(_topic_trade_records(spark, root))


def minute_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.minute_gap_report(lake_trade_bars(spark, root))


def trade_id_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trade_id_gap_report(lake_facts(spark, root))


def trade_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trade_quote_asof(lake_facts(spark, root), _tables(spark, root, "lake_quotes"))


def effective_spread_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.effective_spread_daily(trade_quote_asof(spark, root))


def candle_trade_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.candle_trade_reconciliation(lake_candle_bars(spark, root), lake_facts(spark, root))


def feed_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.feed_coverage_daily(
        _tables(spark, root, "subscriptions"), lake_facts(spark, root), lake_candle_bars(spark, root),
        _tables(spark, root, "lake_quotes"),
    )


def dashboard_refresh(spark: SparkSession, root: str, sel: panels.Selection = panels.DEFAULT_SELECTION,
                      as_of: dt.datetime = panels.DEFAULT_AS_OF, refreshes: int = 1) -> DataFrame:
    """Refresh every panel of the dashboard over serving tables built once from the lake.

    Returns the panels' rows, each as JSON text with its panel's name and its place there.

    The facts and the three bar tables are checkpointed to the shared
    checkpoint folder, so each refresh reads them instead of recomputing
    them from the lake.
    """
    _session.checkpoint_root(spark)
    facts = lake_facts(spark, root).checkpoint()
    trade_bars_df = bar_ops.trade_bars(facts).checkpoint()
    candle_bars = lake_candle_bars(spark, root).checkpoint()
    spread_bars_df = lake_spread_bars(spark, root).checkpoint()
    frames = panels.panels(facts, trade_bars_df, candle_bars, spread_bars_df, sel, as_of)
    return panels.refresh(frames, refreshes)
