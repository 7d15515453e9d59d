"""The live pipelines: broker records to the lake and the serving tables.

Each feed is its own streaming query with its own checkpoint, triggered
every 10 seconds (or ``availableNow`` for a replay).  Micro-batches are
written with ``foreachBatch``; every write is idempotent per batch id, so a
batch replayed after a failure adds nothing.  Now and then a stream merges the
small files of its tables by date and symbol (``sources.merged_lake``).

Serving tables are append-only logs read through an order-independent
rule, so results do not depend on how records fall into micro-batches:

* facts: per-batch facts, read with the fact rule (earliest per key);
  late trades are never dropped;
* candle bars: per-batch closed '1m' candles, read with the candle rule;
* spread bars: per-batch partial sums and counts per (symbol, minute),
  read as their ratio, so a minute spans every batch.

``stream_trade_bars`` keeps one-minute trade bars in Spark's own state
with a one-minute watermark, in update mode; bars a late trade misses
are repaired by the backfill.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.functions import bucket_start, parse_candle_time, utc_date
from ticklake.operators import candles as candle_ops
from ticklake.operators import decode as decode_ops
from ticklake.operators import frames as frame_ops
from ticklake.operators import quotes as quote_ops
from ticklake.operators import trades as trade_ops
from ticklake.operators.tables import latest_by_key
from ticklake.sources.lake import append_lake_batch, read_lake, with_trade_date
from ticklake.sources.merged_lake import append_and_merge, read_merged_lake
from ticklake.sources.topics import topic_stream

LIVE_TRIGGER = {"processingTime": "10 seconds"}
REPLAY_TRIGGER = {"availableNow": True}


@dataclass(frozen=True)
class TradeSinks:
    """Where the trade stream writes: lake, fact log, bar table and checkpoints."""

    lake: str
    facts: str
    bars: str
    checkpoint: str


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in one partition for each core.

    Every trigger loads and commits every partition of the state, however few
    rows it holds.  A stream keeps the number it first started with.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _with_batch(fn):
    """Skip empty micro-batches and cache non-empty ones around ``fn``'s several writes."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.count():  # Fills the cache on all cores at once.
                fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def start_batches(df: DataFrame, fn, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start a stream whose non-empty micro-batches go to ``fn(batch, batch_id)``."""
    return _start(df, _with_batch(fn), checkpoint, trigger)


def side_by_side(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes of one micro-batch at once, so that one uses the cores that another leaves idle.

    Returns when all have ended, and fails if any has failed.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    for write in running:
        write.result()


# Trades.

def decoded_trades(records: DataFrame) -> DataFrame:
    """Trade messages decoded from a record stream (with the record's timestamp)."""
    return decode_ops.decode_messages(topic_stream(records, schemas.TOPIC_TRADES), schemas.TOPIC_TRADES, ("timestamp",))


def write_trade_batch(batch: DataFrame, batch_id: int, sinks: TradeSinks) -> None:
    """One trade micro-batch: its rows into the lake, and its facts into the fact log."""
    rows = batch.select(*trade_ops.LAKE_TRADE_COLUMNS)
    facts = trade_ops.fact_trades(trade_ops.type_trades(rows)).withColumn("date", utc_date("event_time"))
    side_by_side(
        batch.sparkSession,
        lambda: append_and_merge(with_trade_date(rows), sinks.lake, batch_id, schemas.LAKE_TRADES),
        lambda: append_and_merge(facts, sinks.facts, batch_id, schemas.FACT_TRADES),
    )


def stream_trades(records: DataFrame, sinks: TradeSinks, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Trade records to the lake and the fact log, one checkpoint."""
    fn = _with_batch(lambda b, i: write_trade_batch(b, i, sinks))
    return _start(decoded_trades(records), fn, f"{sinks.checkpoint}/trades", trigger, None)


def read_facts(spark: SparkSession, fact_log: str) -> DataFrame:
    """The fact table: the fact rule over every batch's facts."""
    log = read_merged_lake(spark, fact_log, schemas.FACT_TRADES)
    return trade_ops.earliest_per_key(log.select(*trade_ops.FACT_COLUMNS))


def streaming_trade_bars(records: DataFrame, watermark: str = "1 minute") -> DataFrame:
    """One-minute trade bars kept in streaming state, deduplicated within the watermark."""
    typed = trade_ops.type_trades(decoded_trades(records).select(*trade_ops.LAKE_TRADE_COLUMNS))
    facts = (
        trade_ops.complete_rows(typed)
        .withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(["symbol", "trade_id"])
    )
    q = F.col("quantity")
    return (
        facts.groupBy("symbol", F.window("event_time", "1 minute").alias("w"))
        .agg(
            F.sum(q).alias("volume"),
            F.sum(F.col("price") * q).alias("notional"),
            F.count(F.lit(1)).alias("trade_count"),
            F.sum(F.when(F.col("side") == "BUY", q).otherwise(F.lit(0.0))).alias("buy_volume"),
            F.sum(F.when(F.col("side") == "SELL", q).otherwise(F.lit(0.0))).alias("sell_volume"),
        )
        .select(
            "symbol",
            F.col("w.start").alias("time"),
            "volume",
            F.try_divide("notional", "volume").alias("vwap"),
            "trade_count",
            "buy_volume",
            "sell_volume",
        )
    )


def stream_trade_bars(records: DataFrame, bars_path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Upsert the stateful bars: each trigger appends its updated bars with ``_version`` = batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_version", F.lit(int(batch_id)).cast("bigint")).withColumn("date", utc_date("time"))
        append_and_merge(rows, bars_path, batch_id, schemas.VERSIONED_TRADE_BARS)

    with state_partitions(records.sparkSession):
        return (
            streaming_trade_bars(records)
            .writeStream.outputMode("update")
            .foreachBatch(_with_batch(write))
            .option("checkpointLocation", f"{checkpoint}/trade_bars")
            .trigger(**trigger)
            .start()
        )


def read_stream_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """The stream's bar table, each (symbol, time) at its latest version."""
    rows = read_merged_lake(spark, bars_path, schemas.VERSIONED_TRADE_BARS).select(*schemas.VERSIONED_TRADE_BARS.fieldNames())
    return latest_by_key(rows).drop("_version")


# Candles.

def decoded_candles(records: DataFrame) -> DataFrame:
    return decode_ops.decode_messages(topic_stream(records, schemas.TOPIC_KLINES), schemas.TOPIC_KLINES)


def stream_candles(records: DataFrame, lake: str, bars: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Closed candles to the lake, and each batch's closed '1m' updates to the candle log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        closed = candle_ops.closed_candles(batch)
        append_and_merge(closed.withColumn("date", utc_date(parse_candle_time("open_time"))), lake, batch_id, schemas.LAKE_KLINES)
        winners = candle_ops.ohlcv_bars(closed.filter(F.col("interval") == "1m"))
        kept = closed.join(winners.select("symbol", "time"), (closed["symbol"] == winners["symbol"]) &
                           (parse_candle_time(closed["open_time"]) == winners["time"]), "left_semi")
        append_and_merge(kept.withColumn("date", utc_date(parse_candle_time("open_time"))), bars, batch_id, schemas.LAKE_KLINES)

    return _start(decoded_candles(records), _with_batch(write), f"{checkpoint}/klines", trigger)


def read_candle_bars(spark: SparkSession, bars: str) -> DataFrame:
    """Candle bars: the candle rule over every batch's closed updates."""
    return candle_ops.ohlcv_bars(read_merged_lake(spark, bars, schemas.LAKE_KLINES).select(*schemas.LAKE_KLINES.fieldNames()))


# Quotes.

def decoded_quotes(records: DataFrame) -> DataFrame:
    """Quote messages with the broker timestamp as event time."""
    rows = decode_ops.decode_messages(topic_stream(records, schemas.TOPIC_QUOTES), schemas.TOPIC_QUOTES, ("timestamp",))
    return rows.withColumnRenamed("timestamp", "event_time").select(*schemas.LAKE_QUOTES.fieldNames())


def spread_sums(quotes: DataFrame) -> DataFrame:
    """Sum and number of the spreads per (symbol, minute); both add up over micro-batches."""
    spread = quote_ops.quote_spread(quotes).filter(F.col("symbol").isNotNull())
    return spread.groupBy("symbol", bucket_start("event_time", 60).alias("time")).agg(
        F.sum("spread").alias("spread_sum"), F.count("spread").alias("spreads")
    )


def stream_quotes(records: DataFrame, lake: str, partials: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Quotes to the lake; per batch, spread sums and counts per (symbol, minute) to the partial log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_and_merge(batch.withColumn("date", utc_date("event_time")), lake, batch_id, schemas.LAKE_QUOTES)
        append_and_merge(spread_sums(batch).withColumn("date", utc_date("time")), partials, batch_id, SPREAD_PARTIALS)

    return _start(decoded_quotes(records), _with_batch(write), f"{checkpoint}/bookticker", trigger)


SPREAD_PARTIALS = schemas.columns("symbol STRING, time TIMESTAMP, spread_sum DOUBLE, spreads BIGINT")


def read_spread_bars(spark: SparkSession, partials: str) -> DataFrame:
    """Spread bars: summed partial sums over summed counts, per (symbol, minute)."""
    rows = read_merged_lake(spark, partials, SPREAD_PARTIALS)
    return rows.groupBy("symbol", "time").agg(
        F.try_divide(F.sum("spread_sum"), F.sum("spreads")).alias("avg_spread")
    )


# Freshness.

def freshness(records: DataFrame) -> DataFrame:
    """Per symbol: latest valid trade time and latest broker time (streaming aggregate)."""
    rows = decoded_trades(records).filter(F.col("symbol").isNotNull())
    typed = rows.withColumn("et", trade_ops.parse_event_time("event_time"))
    return typed.groupBy("symbol").agg(F.max("et").alias("latest"), F.max("timestamp").alias("last_seen"))


def stream_freshness_monitor(records: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep the per-symbol freshness table current: the complete result is rewritten each trigger."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    with state_partitions(records.sparkSession):
        return (
            freshness(records).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/freshness").trigger(**trigger).start()
        )


# Socket frames to broker records.

TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CANDLE_TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def _json(cols: dict) -> F.Column:
    return F.to_json(F.struct(*[c.alias(n) for n, c in cols.items()]), {"ignoreNullFields": "false"})


def frame_records(routed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Broker records (recv_time, topic, key, value) for subscribed, well-formed frames (``routed`` comes from ``route``)."""
    topic, value = F, F
    for feed, cols, own in (
        (frame_ops.FEED_TRADE, frame_ops.trade_columns(), schemas.TOPIC_TRADES),
        (frame_ops.FEED_KLINE, frame_ops.kline_columns(), schemas.TOPIC_KLINES),
        (frame_ops.FEED_QUOTE, frame_ops.quote_columns(), schemas.TOPIC_QUOTES),
    ):
        text = {}
        for name, c in cols.items():
            if name in ("open_time", "close_time"):
                text[name] = F.date_format(c, CANDLE_TIME_TEXT)
            elif name == "event_time":
                text[name] = F.date_format(c, TIME_TEXT)
            else:
                text[name] = c
        topic = topic.when(F.col("feed") == feed, F.lit(own))
        value = value.when(F.col("feed") == feed, _json(text))
    return frame_ops.select_subscribed(routed, subscriptions).select(
        "recv_time", topic.alias("topic"), F.col("symbol").cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def stream_frames_to_topics(frames: DataFrame, subscriptions: DataFrame, records_out: str, quality_out: str,
                            checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Ingest a frame stream: publish records per feed topic and count bad frames per day.

    Both outputs are written per batch id (idempotent); the quality
    counts are summed over batches when read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_lake_batch(frame_records(batch, subscriptions), records_out, batch_id, ("topic",))
        counts = frame_ops.frame_quality_counts(batch).withColumnRenamed("day", "date")
        append_lake_batch(counts, quality_out, batch_id, ("date",))

    return _start(frame_ops.route(frames), _with_batch(write), f"{checkpoint}/frames", trigger)


FRAME_RECORDS = schemas.columns("recv_time TIMESTAMP, topic STRING, key BINARY, value BINARY")
FRAME_QUALITY = schemas.columns("feed STRING, status STRING, frames BIGINT")


def read_frame_records(spark: SparkSession, records_out: str) -> DataFrame:
    """Published records, one per kept frame."""
    return read_lake(spark, records_out, FRAME_RECORDS, ("topic",)).select("recv_time", "topic", "key", "value")


def read_frame_quality(spark: SparkSession, quality_out: str) -> DataFrame:
    """Frame counts per (day, feed, status), summed over batches."""
    rows = read_lake(spark, quality_out, FRAME_QUALITY, ("date",))
    return rows.groupBy(F.col("date").alias("day"), "feed", "status").agg(F.sum("frames").alias("frames"))


def run_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Run the feed queries as one application: return when any of them ends, then stop the rest."""
    end = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while all(q.isActive for q in queries) and (end is None or time.monotonic() < end):
            queries[0].awaitTermination(0.5)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until_consumed(queries: list[StreamingQuery]) -> None:
    """Run the feeds as one application over records that are all there.

    The application ends once every feed has processed everything, or as soon as
    one of them ends or fails.
    """
    with ThreadPoolExecutor(len(queries)) as waiting:
        done = [waiting.submit(q.processAllAvailable) for q in queries]
        while all(q.isActive for q in queries) and not all(d.done() for d in done):
            wait(done, timeout=0.2)
        if all(q.isActive for q in queries):
            queries[0].stop()
        run_all(queries)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query (replays with ``availableNow`` end on their own)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

