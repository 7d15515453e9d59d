"""Raw socket frames: unwrapping, routing, field rules and normalised messages.

A frame is one JSON text, either ``{"stream": ..., "data": {...}}`` or the
bare data object.  Frames are parsed once into a ``VARIANT`` with
``try_parse_json`` (bad text gives null, never an error), and every field
rule is a check of the variant's value kind, so the whole path stays in
the JVM and a malformed frame is tagged instead of failing the job.
Member names are case-sensitive (``b`` and ``B`` are different fields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import enclosed, json_decimal_text, one_json_object, trimmed, utc_date, with_computed

FEED_TRADE = "trade"
FEED_KLINE = "kline"
FEED_QUOTE = "bookTicker"

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def kind(v: Column) -> Column:
    """Kind of a variant value: 'OBJECT', 'STRING', 'BIGINT', 'DECIMAL(3,1)', ... (null when absent)."""
    return F.schema_of_variant(v)


def _as(v: Column, type_name: str) -> Column:
    return F.try_variant_get(v, "$", type_name)


def _all(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def unwrap(frames: DataFrame) -> DataFrame:
    """Frames plus ``parsed`` (one JSON object), and variant columns ``_stream`` and ``_data``."""
    v = F.try_variant_get(enclosed(F.col("frame")), "$.v[0]", "variant")
    obj = one_json_object(F.col("frame"))
    stream_v = F.variant_get(v, "$.stream", "variant")
    stream = F.when(obj, F.when(kind(stream_v) == "STRING", _as(stream_v, "string")).otherwise(F.lit("")))
    data = F.when(obj, F.coalesce(F.variant_get(v, "$.data", "variant"), v))
    return with_computed(frames, {"parsed": obj, "_stream": stream, "_data": data})


def unwrap_frames(frames: DataFrame) -> DataFrame:
    """recv_time, conn_id, parsed, stream name and data object (as JSON text) per frame."""
    return unwrap(frames).select(
        "recv_time", "conn_id", "parsed", F.col("_stream").alias("stream"), F.to_json("_data").alias("data")
    )


# Members of the data object, by feed.  Each feed fills the slots it needs, so
# that a frame is only searched for the members of its own feed.
MEMBERS = {
    "event_millis": {FEED_TRADE: "$.E", FEED_KLINE: "$.E"},
    "open_millis": {FEED_KLINE: "$.k.t"},
    "close_millis": {FEED_KLINE: "$.k.T"},
    "symbol": {FEED_TRADE: "$.s", FEED_KLINE: "$.s", FEED_QUOTE: "$.s"},
    "interval": {FEED_KLINE: "$.k.i"},
    "number": {FEED_TRADE: "$.t", FEED_KLINE: "$.k.n", FEED_QUOTE: "$.u"},
    "flag": {FEED_TRADE: "$.m", FEED_KLINE: "$.k.x"},
    "decimal_1": {FEED_TRADE: "$.p", FEED_KLINE: "$.k.o", FEED_QUOTE: "$.b"},
    "decimal_2": {FEED_TRADE: "$.q", FEED_KLINE: "$.k.h", FEED_QUOTE: "$.B"},
    "decimal_3": {FEED_KLINE: "$.k.l", FEED_QUOTE: "$.a"},
    "decimal_4": {FEED_KLINE: "$.k.c", FEED_QUOTE: "$.A"},
    "decimal_5": {FEED_KLINE: "$.k.v"},
}

# Times outside the years 1 to 9999 are no exchange times and don't fit a timestamp.
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def member(slot: str, type_name: str) -> Column:
    """The value in a slot of a routed frame."""
    return _as(F.col(f"_{slot}"), type_name)


def _slot(slot: str, feed: str | None) -> Column:
    """The member that a frame's feed keeps in a slot; ``feed`` is given where all frames are of one."""
    if feed is not None:
        return F.variant_get("_data", MEMBERS[slot][feed], "variant")
    feeds_by_path: dict[str, list[str]] = {}
    for own, path in MEMBERS[slot].items():
        feeds_by_path.setdefault(path, []).append(own)
    found = F
    for path, feeds in feeds_by_path.items():
        found = found.when(F.col("feed").isin(feeds), F.variant_get("_data", path, "variant"))
    return found


def _fits(slot: str, feed: str | None) -> Column:
    """Whether a slot holds a value of its kind; one that a frame's feed doesn't need always fits."""
    value, own = F.col(f"_{slot}"), kind(F.col(f"_{slot}"))
    if slot.startswith("decimal"):
        text = (own == "STRING") & json_decimal_text(_as(value, "string"))
        fits = own.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | own.startswith("DECIMAL") | text
    elif slot.endswith("millis"):
        fits = own.isin(*INTEGER_KINDS) & _as(value, "bigint").between(*EPOCH_MILLIS)
    else:
        fits = own.isin(*{"number": INTEGER_KINDS, "flag": ("BOOLEAN",)}.get(slot, ("STRING",)))
    return fits if feed is not None else F.coalesce(fits, F.lit(False)) | ~F.col("feed").isin(list(MEMBERS[slot]))


def trade_columns() -> dict[str, Column]:
    """Normalised columns of a routed trade frame."""
    return {
        "event_time": F.timestamp_millis(member("event_millis", "bigint")),
        "symbol": member("symbol", "string"),
        "trade_id": member("number", "bigint"),
        "price": member("decimal_1", "double"),
        "quantity": member("decimal_2", "double"),
        "side": F.when(member("flag", "boolean"), F.lit("SELL")).otherwise(F.lit("BUY")),
    }


def kline_columns() -> dict[str, Column]:
    """Normalised columns of a routed candle frame."""
    return {
        "event_time": F.timestamp_millis(member("event_millis", "bigint")),
        "symbol": member("symbol", "string"),
        "interval": member("interval", "string"),
        "open_time": F.date_trunc("second", F.timestamp_millis(member("open_millis", "bigint"))),
        "close_time": F.date_trunc("second", F.timestamp_millis(member("close_millis", "bigint"))),
        "open": member("decimal_1", "double"),
        "high": member("decimal_2", "double"),
        "low": member("decimal_3", "double"),
        "close": member("decimal_4", "double"),
        "volume": member("decimal_5", "double"),
        "trade_count": member("number", "int"),
        "is_closed": member("flag", "boolean"),
    }


def quote_columns() -> dict[str, Column]:
    """Normalised columns of a routed best bid/ask frame."""
    return {
        "symbol": member("symbol", "string"),
        "update_id": member("number", "bigint"),
        "bid_price": member("decimal_1", "double"),
        "bid_qty": member("decimal_2", "double"),
        "ask_price": member("decimal_3", "double"),
        "ask_qty": member("decimal_4", "double"),
    }


def route(frames: DataFrame, only: str | None = None) -> DataFrame:
    """Unwrapped frames plus ``feed`` and ``status`` ('ok', 'malformed', 'unrouted').

    The feed is decided first.  Then only that feed's members are taken from the
    frame, into the slots of ``MEMBERS``, and checked there.  With ``only``, frames
    of other feeds are left out, and with them the search for their members.
    """
    event = F.variant_get("_data", "$.e", "variant")
    event = F.when(kind(event) == "STRING", _as(event, "string"))
    feed = (
        F.when(F.col("_stream").contains("@bookTicker"), F.lit(FEED_QUOTE))
        .when(event == F.lit("trade"), F.lit(FEED_TRADE))
        .when(event == F.lit("kline"), F.lit(FEED_KLINE))
    )
    fed = with_computed(unwrap(frames), {"feed": feed})
    if only is not None:
        fed = fed.filter(F.col("feed") == only)
    needed = [name for name, paths in MEMBERS.items() if only is None or only in paths]
    slots = fed.withColumns({f"_{name}": _slot(name, only) for name in needed})
    status = (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(F.col("feed").isNull(), F.lit("unrouted"))
        .when(_all([_fits(name, only) for name in needed]), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    return with_computed(slots, {"status": status})


def route_frames(frames: DataFrame) -> DataFrame:
    """recv_time, conn_id, frame, feed and status of every frame; bad frames are tagged, not fatal."""
    return route(frames).select("recv_time", "conn_id", "frame", "feed", "status")


def _normalize(routed: DataFrame, feed: str, cols: dict[str, Column]) -> DataFrame:
    return routed.filter((F.col("feed") == feed) & (F.col("status") == "ok")).select(
        "recv_time", *[c.alias(n) for n, c in cols.items()]
    )


def normalize_trades(routed: DataFrame) -> DataFrame:
    """Trade messages of well-formed trade frames (``routed`` comes from ``route``)."""
    return _normalize(routed, FEED_TRADE, trade_columns())


def normalize_candles(routed: DataFrame) -> DataFrame:
    """Candle messages of well-formed candle frames, unfinished updates included."""
    return _normalize(routed, FEED_KLINE, kline_columns())


def normalize_quotes(routed: DataFrame) -> DataFrame:
    """Best bid/ask messages of well-formed quote frames."""
    return _normalize(routed, FEED_QUOTE, quote_columns())


def configured_symbols(subscriptions: DataFrame) -> DataFrame:
    """(name, interval) of active subscriptions: trimmed, upper-cased, '1m' by default."""
    return (
        subscriptions.filter(F.col("active") == F.lit(True))
        .select(
            F.upper(trimmed(F.col("symbol"))).alias("name"),
            F.coalesce(F.col("kline_interval"), F.lit("1m")).alias("interval"),
        )
        .distinct()
    )


def select_subscribed(routed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Routed frames with status 'ok' of configured, active symbols.

    Candles also need their interval among the symbol's configured ones.
    Adds ``symbol`` (as in the frame).
    """
    interval = member("interval", "string") if "_interval" in routed.columns else F.lit(None).cast("string")
    ok = routed.filter(F.col("status") == "ok").withColumns({"symbol": member("symbol", "string"), "_candle": interval})
    subs = configured_symbols(subscriptions)
    cond = (F.upper(ok["symbol"]) == subs["name"]) & (
        (ok["feed"] != F.lit(FEED_KLINE)) | (ok["_candle"] == subs["interval"])
    )
    return ok.join(subs, cond, "left_semi")


def select_subscriptions(routed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """recv_time, conn_id, feed, symbol and frame text of every kept frame."""
    return select_subscribed(routed, subscriptions).select("recv_time", "conn_id", "feed", "symbol", "frame")


def frame_quality_counts(routed: DataFrame) -> DataFrame:
    """Frames per (UTC day of arrival, feed, status); a null feed is its own group."""
    return routed.groupBy(utc_date("recv_time").alias("day"), "feed", "status").agg(
        F.count(F.lit(1)).alias("frames")
    )


def heavy_hitter_symbols(routed: DataFrame, support: float = 0.01) -> DataFrame:
    """Per UTC day, symbols with at least ``support`` of that day's well-formed frames.

    Counts are exact per (day, symbol) -- a hash aggregate with map-side
    combining, so a hot symbol costs nothing extra -- and the day total
    comes from those counts, not from a second pass over the frames.
    """
    counts = (
        routed.filter(F.col("status") == "ok")
        .select(utc_date("recv_time").alias("day"), member("symbol", "string").alias("symbol"))
        .groupBy("day", "symbol")
        .agg(F.count(F.lit(1)).alias("frames_estimate"))
    )
    day_total = F.sum("frames_estimate").over(Window.partitionBy("day"))
    return (
        counts.withColumn("day_frames", day_total)
        .filter(F.col("frames_estimate") >= F.lit(support) * F.col("day_frames"))
        .select("day", "symbol", "frames_estimate")
    )


# Reference statements (DuckDB).

def _int_sql(path: str) -> str:
    return (f"coalesce(json_type(d, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(d->>'{path}' AS BIGINT) IS NOT NULL, false)")


def _str_sql(path: str) -> str:
    return f"coalesce(json_type(d, '{path}') = 'VARCHAR', false)"


def _bool_sql(path: str) -> str:
    return f"coalesce(json_type(d, '{path}') = 'BOOLEAN', false)"


def _dec_sql(path: str) -> str:
    return (
        f"coalesce(json_type(d, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d, '{path}') = 'VARCHAR' AND "
        f"regexp_full_match(d->>'{path}', '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false)"
    )


_TRADE_OK_SQL = " AND ".join([_int_sql("$.E"), _str_sql("$.s"), _int_sql("$.t"), _dec_sql("$.p"), _dec_sql("$.q"),
                              _bool_sql("$.m")])
_KLINE_OK_SQL = " AND ".join([_int_sql("$.E"), _str_sql("$.s"), "coalesce(json_type(d, '$.k') = 'OBJECT', false)",
                              _int_sql("$.k.t"), _int_sql("$.k.T"), _str_sql("$.k.i"), _dec_sql("$.k.o"),
                              _dec_sql("$.k.h"), _dec_sql("$.k.l"), _dec_sql("$.k.c"), _dec_sql("$.k.v"),
                              _int_sql("$.k.n"), _bool_sql("$.k.x")])
_QUOTE_OK_SQL = " AND ".join([_int_sql("$.u"), _str_sql("$.s"), _dec_sql("$.b"), _dec_sql("$.B"), _dec_sql("$.a"),
                              _dec_sql("$.A")])

UNWRAPPED_SQL = """
SELECT CAST(timezone('UTC', recv_time) AS TIMESTAMP) AS recv_time, conn_id, frame, j IS NOT NULL AS parsed,
       CASE WHEN j IS NULL THEN NULL WHEN json_type(j, '$.stream') = 'VARCHAR' THEN j->>'$.stream' ELSE '' END AS stream,
       CASE WHEN j IS NULL THEN NULL WHEN json_exists(j, '$.data') THEN j->'$.data' ELSE j END AS d
FROM (SELECT *, CASE WHEN json_valid(frame) AND json_type(frame) = 'OBJECT' THEN CAST(frame AS JSON) END AS j FROM ws_frames)
"""

ROUTED_SQL = f"""
SELECT *, CASE WHEN NOT parsed THEN 'malformed' WHEN feed IS NULL THEN 'unrouted'
               WHEN feed = 'trade' AND {_TRADE_OK_SQL} THEN 'ok'
               WHEN feed = 'kline' AND {_KLINE_OK_SQL} THEN 'ok'
               WHEN feed = 'bookTicker' AND {_QUOTE_OK_SQL} THEN 'ok' ELSE 'malformed' END AS status
FROM (SELECT *, CASE WHEN contains(stream, '@bookTicker') THEN 'bookTicker'
                     WHEN json_type(d, '$.e') = 'VARCHAR' AND d->>'$.e' = 'trade' THEN 'trade'
                     WHEN json_type(d, '$.e') = 'VARCHAR' AND d->>'$.e' = 'kline' THEN 'kline' END AS feed
      FROM ({UNWRAPPED_SQL}))
"""

ROUTE_FRAMES_SQL = f"SELECT recv_time, conn_id, frame, feed, status FROM ({ROUTED_SQL})"
FRAME_QUALITY_COUNTS_SQL = f"SELECT CAST(recv_time AS DATE) AS day, feed, status, count(*) AS frames FROM ({ROUTED_SQL}) GROUP BY ALL"

_TRADE_COLUMNS_SQL = """
recv_time, make_timestamp(CAST(d->>'$.E' AS BIGINT) * 1000) AS event_time, d->>'$.s' AS symbol,
CAST(d->>'$.t' AS BIGINT) AS trade_id, CAST(d->>'$.p' AS DOUBLE) AS price, CAST(d->>'$.q' AS DOUBLE) AS quantity,
CASE WHEN CAST(d->>'$.m' AS BOOLEAN) THEN 'SELL' ELSE 'BUY' END AS side
"""
NORMALIZE_TRADES_SQL = f"SELECT {_TRADE_COLUMNS_SQL} FROM ({ROUTED_SQL}) WHERE feed = 'trade' AND status = 'ok'"
NORMALIZE_QUOTES_SQL = f"""
SELECT recv_time, d->>'$.s' AS symbol, CAST(d->>'$.u' AS BIGINT) AS update_id, CAST(d->>'$.b' AS DOUBLE) AS bid_price,
       CAST(d->>'$.B' AS DOUBLE) AS bid_qty, CAST(d->>'$.a' AS DOUBLE) AS ask_price, CAST(d->>'$.A' AS DOUBLE) AS ask_qty
FROM ({ROUTED_SQL}) WHERE feed = 'bookTicker' AND status = 'ok'
"""
NORMALIZE_CANDLES_SQL = f"""
SELECT recv_time, make_timestamp(CAST(d->>'$.E' AS BIGINT) * 1000) AS event_time, d->>'$.s' AS symbol,
       d->>'$.k.i' AS interval, date_trunc('second', make_timestamp(CAST(d->>'$.k.t' AS BIGINT) * 1000)) AS open_time,
       date_trunc('second', make_timestamp(CAST(d->>'$.k.T' AS BIGINT) * 1000)) AS close_time,
       CAST(d->>'$.k.o' AS DOUBLE) AS open, CAST(d->>'$.k.h' AS DOUBLE) AS high, CAST(d->>'$.k.l' AS DOUBLE) AS low,
       CAST(d->>'$.k.c' AS DOUBLE) AS close, CAST(d->>'$.k.v' AS DOUBLE) AS volume,
       CAST(d->>'$.k.n' AS INTEGER) AS trade_count, CAST(d->>'$.k.x' AS BOOLEAN) AS is_closed
FROM ({ROUTED_SQL}) WHERE feed = 'kline' AND status = 'ok'
"""
SUBSCRIBED_SQL = f"""
SELECT r.* FROM ({ROUTED_SQL}) r
WHERE r.status = 'ok' AND EXISTS (
  SELECT 1 FROM subscriptions s
  WHERE s.active AND upper(trim(s.symbol)) = upper(r.d->>'$.s')
    AND (r.feed <> 'kline' OR coalesce(s.kline_interval, '1m') = r.d->>'$.k.i'))
"""
SELECT_SUBSCRIPTIONS_SQL = f"SELECT recv_time, conn_id, feed, d->>'$.s' AS symbol, frame FROM ({SUBSCRIBED_SQL})"
FRAMES_TO_TRADE_BARS_SQL = f"""
WITH facts AS (
  SELECT * FROM (SELECT {_TRADE_COLUMNS_SQL} FROM ({SUBSCRIBED_SQL}) WHERE feed = 'trade')
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY event_time, price, quantity, side) = 1
)
SELECT symbol, date_trunc('minute', event_time) AS time, sum(quantity) AS volume,
       CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(price * quantity) / sum(quantity) END AS vwap,
       count(*) AS trade_count, coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0.0) AS buy_volume,
       coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0.0) AS sell_volume
FROM facts GROUP BY 1, 2
"""
