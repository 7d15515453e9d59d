"""Market analytics over facts, bars and quotes.

Order-dependent analytics (sessions, running maxima, as-of lookups, EWMA)
never sort a symbol's whole history in one task: they work per (symbol,
time chunk) and stitch chunks together from one small summary row per
chunk.  A hot symbol therefore spreads over as many tasks as it has
chunks, and the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import bucket_start, id_rank, parse_event_time, parse_id, trimmed, utc_date
from ticklake.operators.bars import BAR_CTES, FACT_CTES
from ticklake.operators.candles import OHLCV_BARS_SQL
from ticklake.operators.decode import DECODE_RECORDS_SQL
from ticklake.operators.quotes import QUOTES_UTC_SQL, UID_RANK_SQL
from ticklake.sqltext import with_ctes

MINUTE_US = 60_000_000
HOUR = 3600


def _shift(ts: str, micros: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(micros))


# Returns and volatility.

def minute_returns(candle_bars: DataFrame) -> DataFrame:
    """Log return between a bar's close and the close exactly one minute earlier.

    Each close counts for its own minute and, as the previous close, for the
    next one.  One aggregate keyed by (symbol, time) brings them together, so
    the bars are read once and no symbol is concentrated in one task.
    """
    none = F.lit(None).cast("double")
    own = F.struct("time", "close", none.alias("prev_close"))
    following = F.struct(_shift("time", MINUTE_US).alias("time"), none.alias("close"), F.col("close").alias("prev_close"))
    return (
        candle_bars.filter(F.col("close") > 0)
        .select("symbol", F.inline(F.array(own, following)))
        .groupBy("symbol", "time")
        .agg(F.max("prev_close").alias("prev_close"), F.max("close").alias("close"))
        .filter(F.col("prev_close").isNotNull() & F.col("close").isNotNull())
        .withColumn("log_return", F.log(F.col("close") / F.col("prev_close")))
    )


def market_beta_daily(returns: DataFrame, min_minutes: int = 30, min_deviation: float = 1e-9) -> DataFrame:
    """Per (UTC day, symbol): correlation and beta of its returns against the market.

    The market return of a minute is the mean return of all other symbols in
    it; minutes without one don't count.  It follows from one sum a minute, so
    symbols are never paired.  A minute holds at most one row for each symbol.
    Days with fewer than ``min_minutes`` minutes, or on which either side
    stands still, are left out.
    """
    minute = Window.partitionBy("time")
    others = F.count(F.lit(1)).over(minute) - 1
    rows = returns.select(
        "symbol", "time", "log_return", others.alias("others"),
        F.try_divide(F.sum("log_return").over(minute) - F.col("log_return"), others).alias("market"),
    ).filter(F.col("others") > 0)
    return (
        rows.groupBy(utc_date("time").alias("day"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("minutes"),
            F.stddev("log_return").alias("own_deviation"),
            F.stddev("market").alias("market_deviation"),
            F.covar_samp("log_return", "market").alias("covariance"),
        )
        .filter(
            (F.col("minutes") >= min_minutes)
            & (F.col("own_deviation") > min_deviation)
            & (F.col("market_deviation") > min_deviation)
        )
        .select(
            "day", "symbol", "minutes",
            (F.col("covariance") / F.col("own_deviation") / F.col("market_deviation")).alias("correlation"),
            (F.col("covariance") / F.col("market_deviation") / F.col("market_deviation")).alias("beta"),
        )
    )


def realized_volatility_daily(returns: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): number of returns and sqrt of the summed squared log returns."""
    return returns.groupBy("symbol", utc_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("returns"), F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias("realized_vol")
    )


# Exponentially weighted close.

def ewma_close(candle_bars: DataFrame, alpha: float = 0.1) -> DataFrame:
    """EWMA of closes per symbol, bar by bar: e0 = c0, e = alpha c + (1 - alpha) e_prev.

    Two levels, both exact.  Within a (symbol, UTC day) the recursion runs over
    the sorted closes, at most 1,440, starting from zero.  Across a symbol's days
    it runs over one end value for each day.  Every bar then adds the value that
    its day began with, decayed by the bar's place in the day.
    """
    decay = 1.0 - alpha

    def running(values: str, start: F.Column, step) -> F.Column:
        """The start value, and the value after each element."""
        # A null close makes every later value null, so the array must allow nulls.
        return F.aggregate(values, F.array(start).cast("array<double>"), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))

    days = candle_bars.groupBy("symbol", utc_date("time").alias("day")).agg(F.sort_array(F.collect_list(F.struct("time", "close"))).alias("bars"))
    local = running("bars", F.lit(0.0), lambda last, bar: alpha * bar["close"] + decay * last)
    days = days.withColumn("local", local).select(
        "symbol", "day", "bars", "local", F.struct("day", F.size("bars").alias("n"), F.element_at("local", -1).alias("end")).alias("own")
    )
    chained = days.groupBy("symbol").agg(
        F.sort_array(F.collect_list("own")).alias("ends"), F.min(F.struct("day", F.col("bars")[0]["close"].alias("close"))).alias("first")
    )
    carried = running("ends", F.col("first.close"), lambda last, day: F.pow(F.lit(decay), day["n"]) * last + day["end"])
    carries = chained.withColumn("carried", carried).select("symbol", F.posexplode("ends").alias("i", "own"), "carried").select(
        "symbol", F.col("own.day").alias("day"), F.get("carried", F.col("i")).alias("carry")
    )
    return days.join(carries, ["symbol", "day"]).select("symbol", "carry", "local", F.posexplode("bars").alias("i", "bar")).select(
        "symbol", "bar.time", "bar.close",
        (F.pow(F.lit(decay), F.col("i") + 1) * F.col("carry") + F.get("local", F.col("i") + 1)).alias("ewma"),
    )


# Volume shape.

def volume_profile(facts: DataFrame, step: float = 0.001) -> DataFrame:
    """Traded volume per (symbol, UTC day, log-price bucket (1 + step) wide)."""
    base = math.log1p(step)
    bucket = F.floor(F.log(F.col("price")) / F.lit(base)).cast("bigint")
    return (
        facts.filter(F.col("price") > 0)
        .select("symbol", utc_date("event_time").alias("day"), bucket.alias("bucket"), "quantity")
        .groupBy("symbol", "day", "bucket")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("volume"))
        .select("symbol", "day", "bucket", F.pow(F.lit(1.0 + step), F.col("bucket")).alias("bucket_low"), "trades", "volume")
    )


def intraday_volume_curve(facts: DataFrame) -> DataFrame:
    """Per (symbol, minute of the UTC day): trades and summed quantity per trading day."""
    micros = F.unix_micros("event_time")
    minute_of_day = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(MINUTE_US)).cast("int")
    per_minute = facts.groupBy("symbol", minute_of_day.alias("minute_of_day")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("qty")
    )
    days = facts.select("symbol", utc_date("event_time").alias("d")).distinct().groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days")
    )
    return per_minute.join(days, "symbol").select(
        "symbol", "minute_of_day", "trades", (F.col("qty") / F.col("days")).alias("avg_volume")
    )


def large_trade_alerts(facts: DataFrame, factor: float = 10.0) -> DataFrame:
    """Facts with quantity >= factor x the mean quantity of their (symbol, UTC day), and > 0.

    The daily means are an aggregate joined back on (symbol, day); a hot
    symbol-day is split by adaptive skew-join handling instead of being
    sorted in one task as a window would.
    """
    with_day = facts.withColumn("day", utc_date("event_time"))
    means = with_day.groupBy("symbol", "day").agg(F.avg("quantity").alias("mean_quantity"))
    return (
        with_day.join(means, ["symbol", "day"])
        .filter((F.col("quantity") >= F.lit(factor) * F.col("mean_quantity")) & (F.col("quantity") > 0))
        .select("symbol", "trade_id", "event_time", "price", "quantity", "mean_quantity")
    )


def top_symbols_by_volume(facts: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` symbols with the largest notional (a top-k report)."""
    notional = facts.groupBy(utc_date("event_time").alias("day"), "symbol").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("notional")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("notional").desc(), F.col("symbol")))
    return notional.withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "day", F.col("rank").cast("int").alias("rank"), "symbol", "notional"
    )


def trade_id_gap_report(facts: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): id range, facts, and ids missing from the range."""
    return facts.groupBy("symbol", utc_date("event_time").alias("day")).agg(
        F.min("trade_id").alias("first_id"), F.max("trade_id").alias("last_id"), F.count(F.lit(1)).alias("trades")
    ).withColumn("missing", F.col("last_id") - F.col("first_id") + 1 - F.col("trades"))


# Approximate summaries (sketches merge map-side, so hot keys are cheap).

def approx_trade_size_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (symbol, UTC day): facts and approximate 50th, 90th and 99th percentile quantity."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("symbol", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("q")
    ).select("symbol", "day", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_trades(decoded_trades: DataFrame) -> DataFrame:
    """Per (symbol, UTC day of broker time): records and distinct trade ids.

    Sketches miss a bound in percent on days with a handful of trades, so ids
    are counted in two steps: by id, then by day.  Both combine map-side.
    """
    rows = decoded_trades.filter(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    per_id = rows.groupBy("symbol", utc_date("timestamp").alias("day"), "trade_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("symbol", "day").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_trades")
    )


def trade_lags(decoded_trades: DataFrame) -> DataFrame:
    """Decoded trade records with a symbol and valid time, plus ``lag_ms`` = broker time - trade time."""
    rows = decoded_trades.withColumn("et", parse_event_time("event_time")).filter(
        F.col("symbol").isNotNull() & F.col("et").isNotNull()
    )
    lag = F.floor((F.unix_micros("timestamp") - F.unix_micros("et")) / F.lit(1000)).cast("bigint")
    return rows.withColumn("lag_ms", lag)


def approx_lag_quantiles(decoded_trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: records and approximate 50th, 95th and 99th percentile delivery lag."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return trade_lags(decoded_trades).groupBy("symbol").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "symbol", "records", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")
    )


def trade_latency_stats(decoded_trades: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per (symbol, broker-time hour): records, records late by over ``late_ms``, max and mean lag."""
    lags = trade_lags(decoded_trades)
    return lags.groupBy("symbol", bucket_start("timestamp", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("late_records"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"),
    )


# Order-dependent scans, chunked.

def late_trades_behind_watermark(decoded_trades: DataFrame, delay_us: int = MINUTE_US,
                                 chunk_seconds: int = 10) -> DataFrame:
    """Records whose event time is earlier than (max event time of all earlier records) - delay.

    Records are ordered by (broker time, partition, offset) across all
    symbols.  The running maximum is taken within each broker-time chunk
    by a window, and across chunks from one maximum per chunk.  Chunks are
    short, since each one holds the records of all symbols.  Decoding costs more
    than storing, so the decoded times are stored once for both steps.
    """
    rows = decoded_trades.withColumn("et", parse_event_time("event_time")).filter(
        F.col("symbol").isNotNull() & F.col("et").isNotNull()
    ).withColumn("chunk", bucket_start("timestamp", chunk_seconds)).select(
        "timestamp", "partition", "offset", "symbol", "et", "chunk", parse_id("trade_id").alias("trade_id_typed")
    ).checkpoint()
    order = ["timestamp", "partition", "offset"]
    inner = Window.partitionBy("chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_inner = rows.withColumn("inner_max", F.max("et").over(inner))
    chunks = rows.groupBy("chunk").agg(F.max("et").alias("chunk_max"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("chunk", F.max("chunk_max").over(earlier).alias("carry_max"))
    watermark = F.timestamp_micros(F.unix_micros(F.greatest("inner_max", "carry_max")) - F.lit(delay_us))
    return (
        with_inner.join(carry, "chunk", "left")
        .withColumn("watermark", watermark)
        .filter(F.col("et") < F.col("watermark"))
        .select("partition", "offset", "symbol", F.col("trade_id_typed").alias("trade_id"), F.col("et").alias("event_time"), "watermark")
    )


def activity_sessions(facts: DataFrame, gap_seconds: int = 300, chunk_seconds: int = HOUR) -> DataFrame:
    """Bursts of a symbol's facts separated by quiet gaps of at least ``gap_seconds``.

    Sessions are first cut within each (symbol, time chunk), then the
    chunk-level pieces -- at most one per gap or chunk, a time-bounded
    count -- are stitched with the same gap rule.
    """
    gap_us = gap_seconds * 1_000_000
    rows = facts.select("symbol", "event_time", "quantity", bucket_start("event_time", chunk_seconds).alias("chunk"))
    w = Window.partitionBy("symbol", "chunk").orderBy("event_time")
    prev = F.lag("event_time").over(w)
    starts = rows.withColumn(
        "new", F.when(prev.isNull() | (F.unix_micros("event_time") - F.unix_micros(prev) >= gap_us), 1).otherwise(0)
    ).withColumn("piece", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = starts.groupBy("symbol", "chunk", "piece").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("volume"),
    )
    pw = Window.partitionBy("symbol").orderBy("first")
    prev_last = F.lag("last").over(pw)
    stitched = pieces.withColumn(
        "new", F.when(prev_last.isNull() | (F.unix_micros("first") - F.unix_micros(prev_last) >= gap_us), 1).otherwise(0)
    ).withColumn("session", F.sum("new").over(pw.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("symbol", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("last"),
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
    ).select(
        "symbol", "session_start", _shift("last", gap_us).alias("session_end"), F.col("trades").cast("bigint").alias("trades"), "volume"
    )


def minute_gap_report(trade_bars: DataFrame) -> DataFrame:
    """Runs of minutes without a bar between consecutive bars of a symbol.

    Bars are at most one per minute, so a symbol's bars are bounded by
    the calendar, not by trade volume.
    """
    w = Window.partitionBy("symbol").orderBy("time")
    prev = F.lag("time").over(w)
    rows = trade_bars.select("symbol", "time", prev.alias("prev"))
    gaps = rows.filter(F.unix_micros("time") - F.unix_micros("prev") > MINUTE_US)
    return gaps.select(
        "symbol",
        _shift("prev", MINUTE_US).alias("gap_start"),
        _shift("time", -MINUTE_US).alias("gap_end"),
        ((F.unix_micros("time") - F.unix_micros("prev")) / F.lit(MINUTE_US) - 1).cast("bigint").alias("missing_minutes"),
    )


def trade_quote_asof(facts: DataFrame, quotes: DataFrame, chunk_seconds: int = HOUR) -> DataFrame:
    """Each fact with the latest quote of its symbol at or before its event time.

    Trades and quotes are unioned and ordered per (symbol, time chunk);
    a running maximum of the quote ordering struct gives the latest quote
    inside the chunk.  Trades with no quote earlier in their chunk take
    the latest quote of all earlier chunks, from one summary row per
    chunk.  No lookback limit applies.
    """
    q = quotes.filter(F.col("symbol").isNotNull() & F.col("bid_price").isNotNull() & F.col("ask_price").isNotNull())
    qkey = F.struct(
        F.col("event_time").alias("qt"), id_rank("update_id").alias("uid"), F.col("bid_price").alias("bid"),
        F.col("ask_price").alias("ask"),
    )
    quote_rows = q.select(
        "symbol", F.col("event_time").alias("t"), F.lit(0).alias("kind"), qkey.alias("qkey"),
        F.lit(None).cast("bigint").alias("trade_id"), F.lit(None).cast("double").alias("price"),
    )
    trade_rows = facts.select(
        "symbol", F.col("event_time").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast(quote_rows.schema["qkey"].dataType).alias("qkey"),
        "trade_id", "price",
    )
    rows = quote_rows.unionByName(trade_rows).withColumn("chunk", bucket_start("t", chunk_seconds))
    w = Window.partitionBy("symbol", "chunk").orderBy("t", "kind", "qkey").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("inner", F.max("qkey").over(w)).filter(F.col("kind") == 1)
    chunks = rows.groupBy("symbol", "chunk").agg(F.max("qkey").alias("chunk_last"))
    earlier = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("symbol", "chunk", F.max("chunk_last").over(earlier).alias("carry"))
    best = F.coalesce(F.col("inner"), F.col("carry"))
    return within.join(carry, ["symbol", "chunk"], "left").select(
        "symbol", "trade_id", F.col("t").alias("event_time"), "price",
        best.getField("qt").alias("quote_time"), best.getField("bid").alias("bid_price"), best.getField("ask").alias("ask_price"),
    )


def effective_spread_daily(asof_rows: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): trades with a positive prevailing mid and mean effective spread in bps."""
    mid = (F.col("bid_price") + F.col("ask_price")) / F.lit(2.0)
    rows = asof_rows.withColumn("mid", mid).filter(F.col("mid") > 0)
    bps = F.lit(2.0) * F.abs(F.col("price") - F.col("mid")) / F.col("mid") * F.lit(10_000.0)
    return rows.groupBy("symbol", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), F.avg(bps).alias("effective_spread_bps")
    )


def candle_trade_reconciliation(candle_bars: DataFrame, facts: DataFrame) -> DataFrame:
    """Candle and trade bars side by side per (symbol, minute), with the last trade price.

    Trade volume and the last trade price come from one aggregate of the
    facts; the two bar sets meet in a full outer join on (symbol, time).
    """
    trade_side = facts.withColumn("time", bucket_start("event_time", 60)).groupBy("symbol", "time").agg(
        F.sum("quantity").alias("trade_volume"),
        F.max(F.struct("event_time", "trade_id", "price")).getField("price").alias("last_trade_price"),
    )
    candle_side = candle_bars.select("symbol", "time", F.col("volume").alias("candle_volume"), F.col("close").alias("candle_close"))
    return candle_side.join(trade_side, ["symbol", "time"], "full_outer").select(
        "symbol", "time", "candle_volume", "trade_volume",
        (F.col("candle_volume") - F.col("trade_volume")).alias("volume_diff"), "candle_close", "last_trade_price",
    )


def feed_coverage_daily(
    subscriptions: DataFrame, facts: DataFrame, candle_bars: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Per configured symbol and UTC day in the data's date range: facts, candle bars and quotes.

    The feeds are counted once; the small table of counts is checkpointed and
    gives both the date range and the numbers.
    """
    names = subscriptions.filter(F.col("active") == F.lit(True)).select(
        F.upper(trimmed(F.col("symbol"))).alias("symbol")
    ).distinct()
    feeds = {"trades": (facts, "event_time"), "candles": (candle_bars, "time"), "quotes": (quotes, "event_time")}
    rows = None
    for feed, (df, time_col) in feeds.items():
        own = df.select("symbol", utc_date(time_col).alias("day"), F.lit(feed).alias("feed"))
        rows = own if rows is None else rows.unionByName(own)
    counts = rows.groupBy("symbol", "day").agg(*[F.count_if(F.col("feed") == feed).alias(feed) for feed in feeds]).checkpoint()
    bounds = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    days = F.sequence(F.lit(bounds["lo"]).cast("date"), F.lit(bounds["hi"]).cast("date"))
    grid = names.select("symbol", F.explode(days).alias("day"))
    return grid.join(counts, ["symbol", "day"], "left").select(
        "symbol", "day", *[F.coalesce(feed, F.lit(0)).cast("bigint").alias(feed) for feed in feeds]
    )


# Reference statements (DuckDB).

_CANDLES = ("candles", OHLCV_BARS_SQL)
_RETURNS = ("returns", """
SELECT c.symbol, c.time, p.close AS prev_close, c.close, ln(c.close / p.close) AS log_return
FROM candles c JOIN candles p ON p.symbol = c.symbol AND p.time = c.time - INTERVAL 1 MINUTE
WHERE c.close > 0 AND p.close > 0
""")
_TOPIC_TRADES = ("topic_trades", rf"""
SELECT d.*, CAST(timezone('UTC', r.timestamp) AS TIMESTAMP) AS ts,
       CASE WHEN regexp_full_match(d.event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{6}}')
            THEN try_strptime(d.event_time, '%Y-%m-%d %H:%M:%S.%f') END AS et,
       CASE WHEN regexp_full_match(d.trade_id, '[0-9]{{1,19}}') THEN TRY_CAST(d.trade_id AS BIGINT) END AS tid
FROM ({DECODE_RECORDS_SQL}) d JOIN topic_records r
  ON r.topic = 'feed.trades' AND r.partition = d.partition AND r."offset" = d."offset"
""")
_LAGS = ("lags", """
SELECT *, epoch_ms(ts) - epoch_ms(et) AS lag_ms FROM topic_trades WHERE symbol IS NOT NULL AND et IS NOT NULL
""")

MINUTE_RETURNS_SQL = with_ctes(_CANDLES, _RETURNS, final="SELECT * FROM returns")
REALIZED_VOLATILITY_DAILY_SQL = with_ctes(_CANDLES, _RETURNS, final="""
SELECT symbol, CAST(time AS DATE) AS day, count(*) AS returns, sqrt(sum(log_return * log_return)) AS realized_vol
FROM returns GROUP BY 1, 2
""")
MARKET_BETA_DAILY_SQL = with_ctes(
    ("candles", OHLCV_BARS_SQL.replace("lake_klines", "busy_klines")), _RETURNS,
    ("market", """
SELECT a.symbol, a.time, a.log_return, avg(b.log_return) AS market
FROM returns a JOIN returns b ON a.time = b.time AND a.symbol <> b.symbol GROUP BY ALL
"""), final="""
SELECT CAST(time AS DATE) AS day, symbol, count(*) AS minutes, corr(log_return, market) AS correlation,
       covar_pop(log_return, market) / var_pop(market) AS beta
FROM market GROUP BY 1, 2
HAVING count(*) >= 30 AND stddev_samp(log_return) > 1e-9 AND stddev_samp(market) > 1e-9
""")
EWMA_CLOSE_SQL = "WITH RECURSIVE " + with_ctes(_CANDLES, ("numbered", """
SELECT symbol, time, close, row_number() OVER (PARTITION BY symbol ORDER BY time) AS rn FROM candles
"""), ("r", """
SELECT symbol, time, close, rn, close AS ewma FROM numbered WHERE rn = 1
UNION ALL
SELECT n.symbol, n.time, n.close, n.rn, 0.1 * n.close + 0.9 * r.ewma
FROM r JOIN numbered n ON n.symbol = r.symbol AND n.rn = r.rn + 1
"""), final="SELECT symbol, time, close, ewma FROM r")[len("WITH "):]
VOLUME_PROFILE_SQL = with_ctes(*FACT_CTES, final="""
SELECT symbol, CAST(event_time AS DATE) AS day, CAST(floor(ln(price) / ln(1.001)) AS BIGINT) AS bucket,
       pow(1.001, CAST(floor(ln(price) / ln(1.001)) AS BIGINT)) AS bucket_low, count(*) AS trades, sum(quantity) AS volume
FROM facts WHERE price > 0 GROUP BY 1, 2, 3
""")
INTRADAY_VOLUME_CURVE_SQL = with_ctes(*FACT_CTES, final="""
SELECT f.symbol, CAST(hour(event_time) * 60 + minute(event_time) AS INTEGER) AS minute_of_day, count(*) AS trades,
       sum(quantity) / any_value(d.days) AS avg_volume
FROM facts f JOIN (SELECT symbol, count(DISTINCT CAST(event_time AS DATE)) AS days FROM facts GROUP BY 1) d USING (symbol)
GROUP BY 1, 2
""")
LARGE_TRADE_ALERTS_SQL = with_ctes(*FACT_CTES, final="""
SELECT symbol, trade_id, event_time, price, quantity, mean_quantity FROM (
  SELECT *, avg(quantity) OVER (PARTITION BY symbol, CAST(event_time AS DATE)) AS mean_quantity FROM facts)
WHERE quantity >= 10 * mean_quantity AND quantity > 0
""")
TOP_SYMBOLS_BY_VOLUME_SQL = with_ctes(*FACT_CTES, final="""
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, notional FROM (
  SELECT day, symbol, notional, row_number() OVER (PARTITION BY day ORDER BY notional DESC, symbol) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS day, symbol, sum(price * quantity) AS notional FROM facts GROUP BY 1, 2))
WHERE rank <= 10
""")
TRADE_ID_GAP_REPORT_SQL = with_ctes(*FACT_CTES, final="""
SELECT symbol, CAST(event_time AS DATE) AS day, min(trade_id) AS first_id, max(trade_id) AS last_id,
       count(*) AS trades, max(trade_id) - min(trade_id) + 1 - count(*) AS missing
FROM facts GROUP BY 1, 2
""")
TRADE_LATENCY_STATS_SQL = with_ctes(_TOPIC_TRADES, _LAGS, final="""
SELECT symbol, date_trunc('hour', ts) AS hour, count(*) AS records, count(*) FILTER (WHERE lag_ms > 60000) AS late_records,
       max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms
FROM lags GROUP BY 1, 2
""")
LATE_TRADES_BEHIND_WATERMARK_SQL = with_ctes(_TOPIC_TRADES, final="""
SELECT partition, "offset", symbol, tid AS trade_id, et AS event_time, watermark FROM (
  SELECT *, max(et) OVER (ORDER BY ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 MINUTE AS watermark
  FROM topic_trades WHERE symbol IS NOT NULL AND et IS NOT NULL)
WHERE et < watermark
""")
ACTIVITY_SESSIONS_SQL = with_ctes(*FACT_CTES, final="""
SELECT symbol, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS trades, sum(quantity) AS volume
FROM (
  SELECT *, sum(new) OVER (PARTITION BY symbol ORDER BY event_time, trade_id ROWS UNBOUNDED PRECEDING) AS session
  FROM (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= INTERVAL 5 MINUTE
                       THEN 1 ELSE 0 END AS new
        FROM facts WINDOW w AS (PARTITION BY symbol ORDER BY event_time, trade_id)))
GROUP BY symbol, session
""")
MINUTE_GAP_REPORT_SQL = with_ctes(*BAR_CTES, final="""
SELECT symbol, prev + INTERVAL 1 MINUTE AS gap_start, time - INTERVAL 1 MINUTE AS gap_end,
       CAST(date_diff('minute', prev, time) - 1 AS BIGINT) AS missing_minutes
FROM (SELECT symbol, time, lag(time) OVER (PARTITION BY symbol ORDER BY time) AS prev FROM bars)
WHERE time - prev > INTERVAL 1 MINUTE
""")
_LAST_QUOTES = ("last_quotes", f"""
SELECT symbol, event_time, arg_max(bid_price, ({UID_RANK_SQL}, bid_price, ask_price)) AS bid_price,
       arg_max(ask_price, ({UID_RANK_SQL}, bid_price, ask_price)) AS ask_price
FROM ({QUOTES_UTC_SQL}) WHERE symbol IS NOT NULL AND bid_price IS NOT NULL AND ask_price IS NOT NULL
GROUP BY 1, 2
""")
_ASOF = ("asof_rows", """
SELECT f.symbol, f.trade_id, f.event_time, f.price, q.event_time AS quote_time, q.bid_price, q.ask_price
FROM facts f ASOF LEFT JOIN last_quotes q ON f.symbol = q.symbol AND f.event_time >= q.event_time
""")
TRADE_QUOTE_ASOF_SQL = with_ctes(*FACT_CTES, _LAST_QUOTES, _ASOF, final="SELECT * FROM asof_rows")
EFFECTIVE_SPREAD_DAILY_SQL = with_ctes(*FACT_CTES, _LAST_QUOTES, _ASOF, final="""
SELECT symbol, CAST(event_time AS DATE) AS day, count(*) AS trades,
       avg(2 * abs(price - (bid_price + ask_price) / 2) / ((bid_price + ask_price) / 2) * 10000) AS effective_spread_bps
FROM asof_rows WHERE (bid_price + ask_price) / 2 > 0 GROUP BY 1, 2
""")
CANDLE_TRADE_RECONCILIATION_SQL = with_ctes(*FACT_CTES, _CANDLES, ("tb", """
SELECT symbol, date_trunc('minute', event_time) AS time, sum(quantity) AS trade_volume,
       arg_max(price, (event_time, trade_id)) AS last_trade_price
FROM facts GROUP BY 1, 2
"""), final="""
SELECT coalesce(c.symbol, t.symbol) AS symbol, coalesce(c.time, t.time) AS time, c.volume AS candle_volume,
       t.trade_volume, c.volume - t.trade_volume AS volume_diff, c.close AS candle_close, t.last_trade_price
FROM candles c FULL OUTER JOIN tb t ON c.symbol = t.symbol AND c.time = t.time
""")
FEED_COVERAGE_DAILY_SQL = with_ctes(*FACT_CTES, _CANDLES, ("q", QUOTES_UTC_SQL), ("names", """
SELECT DISTINCT upper(trim(symbol)) AS symbol FROM subscriptions WHERE active
"""), ("days", """
SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM (
  SELECT CAST(event_time AS DATE) AS d FROM facts UNION ALL SELECT CAST(time AS DATE) FROM candles
  UNION ALL SELECT CAST(event_time AS DATE) FROM q)
"""), final="""
SELECT n.symbol, d.day,
  (SELECT count(*) FROM facts f WHERE f.symbol = n.symbol AND CAST(f.event_time AS DATE) = d.day) AS trades,
  (SELECT count(*) FROM candles c WHERE c.symbol = n.symbol AND CAST(c.time AS DATE) = d.day) AS candles,
  (SELECT count(*) FROM q WHERE q.symbol = n.symbol AND CAST(q.event_time AS DATE) = d.day) AS quotes
FROM names n, days d
""")
