"""Hand-computed cases on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.operators import analytics, bars, frames, trades
from tests.conftest import tables_dir

UTC = dt.timezone.utc


def lake_trades(spark, rows):
    return spark.createDataFrame(rows, schemas.LAKE_TRADES)


TRADES = [
    # event_time, symbol, side, price, quantity, trade_id
    ("2024-01-01 00:00:05.000000", "BTCUSDT", "BUY", 100.0, 1.0, "1"),
    ("2024-01-01 00:00:08.000000", "BTCUSDT", "SELL", 102.0, 3.0, "2"),
    ("2024-01-01 00:00:08.000000", "BTCUSDT", "SELL", 102.0, 3.0, "2"),
    ("2024-01-01 00:00:45.000000", "BTCUSDT", "BUY", 110.0, 1.0, "3"),
    ("2024-01-01 00:01:00.000000", "BTCUSDT", "SELL", 105.0, 2.0, "4"),
    ("2024-01-01 00:05:00.000000", "BTCUSDT", "BUY", 106.0, 1.0, "5"),
    ("2024-01-01 00:05:10.000000", "BTCUSDT", "BUY", 107.0, 1.0, "6"),
    ("2024-01-01 00:00:50.000000", "BTCUSDT", "SELL", 90.0, 5.0, "7"),
]


def test_trade_bars_worked_case(spark):
    facts = trades.facts_from_lake(lake_trades(spark, TRADES))
    assert facts.count() == 7
    got = {r["time"].minute: r for r in bars.trade_bars(facts).collect()}
    assert got[0]["volume"] == 10 and math.isclose(got[0]["vwap"], 96.6) and got[0]["trade_count"] == 4
    assert (got[0]["buy_volume"], got[0]["sell_volume"]) == (2, 8)
    assert (got[1]["volume"], got[1]["vwap"], got[1]["buy_volume"]) == (2, 105, 0)
    assert (got[5]["volume"], got[5]["vwap"], got[5]["trade_count"]) == (2, 106.5, 2)


def test_fact_rule_keeps_earliest_and_symbols_apart(spark):
    rows = [
        ("2024-01-01 00:00:09.000000", "AUSDT", "BUY", 1.0, 1.0, "9"),
        ("2024-01-01 00:00:03.000000", "AUSDT", "SELL", 2.0, 1.0, "9"),
        ("2024-01-01 00:00:03.000000", "BUSDT", "BUY", 3.0, 1.0, "9"),
        ("bad", "AUSDT", "BUY", 1.0, 1.0, "10"),
        ("2024-01-01 00:00:03.000000", "AUSDT", "BUY", 1.0, 1.0, "x"),
    ]
    facts = {(r["symbol"], r["trade_id"]): r for r in trades.facts_from_lake(lake_trades(spark, rows)).collect()}
    assert set(facts) == {("AUSDT", 9), ("BUSDT", 9)}
    assert facts[("AUSDT", 9)]["side"] == "SELL"
    again = trades.fact_trades(trades.facts_from_lake(lake_trades(spark, rows)))
    assert again.count() == 2


def test_zero_quantity_gives_null_vwap(spark):
    rows = [("2024-01-01 00:00:01.000000", "AUSDT", "UNKNOWN", 5.0, 0.0, "1")]
    bar = bars.trade_bars(trades.facts_from_lake(lake_trades(spark, rows))).first()
    assert bar["volume"] == 0 and bar["vwap"] is None and bar["buy_volume"] == 0 and bar["sell_volume"] == 0


def test_type_trades_rejects_loose_text(spark):
    texts = ["2024-01-01 00:00:01.000000", "2024-02-30 00:00:00.000000", "2024-01-01 00:00:01",
             "2024-01-01T00:00:01.000000", " 2024-01-01 00:00:01.000000", "1704067201000", ""]
    ids = ["12", "12e3", " 12", "-1", "99999999999999999999", "", "7"]
    rows = [(t, "A", "BUY", 1.0, 1.0, i) for t, i in zip(texts, ids)]
    got = trades.type_trades(lake_trades(spark, rows)).collect()
    assert [r["event_time"] is not None for r in got] == [True, False, False, False, False, False, False]
    assert [r["trade_id"] for r in got] == [12, None, None, None, None, None, 7]


def test_normalize_utc_bangkok(spark):
    rows = [("2024-01-01 07:00:00.000000", "A", "BUY", 1.0, 1.0, "1")]
    got = trades.normalize_utc(lake_trades(spark, rows), "Asia/Bangkok").first()["event_time"]
    assert got.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0)


# Frames below are made up for the test, in the exchange's layout.
FRAMES = [
    '{"stream":"btcusdt@trade","data":{"e":"trade","E":1704067205000,"s":"BTCUSDT","t":1,"p":"100.00","q":"1.0","m":false}}',
    '{"e":"trade","E":1704067208000,"s":"BTCUSDT","t":2,"p":"102.00","q":"3.0","m":true}',
    '{"stream":"btcusdt@kline_1m","data":{"e":"kline","E":1704067260001,"s":"BTCUSDT","k":{"t":1704067200000,"T":1704067259999,"i":"1m","o":"100","h":"110","l":"90","c":"90","v":"10","n":4,"x":true}}}',
    '{"stream":"btcusdt@bookTicker","data":{"u":7,"s":"BTCUSDT","b":"99.5","B":"4","a":"100.0","A":"6"}}',
    '{"u":8,"s":"BTCUSDT","b":"99.5","B":"4","a":"100.0","A":"6"}',
    '{"result":null,"id":1}',
    '{"stream":"btcusdt@trade","data":{"e":"trade","E":17',
    '{"e":"trade","E":1704067208000,"s":"BTCUSDT","t":3,"q":"3.0","m":true}',
    '{"e":"trade","E":1704067208000,"s":"BTCUSDT","t":4,"p":"NaN","q":"3.0","m":true}',
]


def frame_rows(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(t, 0, f) for f in FRAMES], schemas.WS_FRAMES)


def test_route_frames(spark):
    got = [(r["feed"], r["status"]) for r in frames.route_frames(frame_rows(spark)).collect()]
    assert got == [
        ("trade", "ok"), ("trade", "ok"), ("kline", "ok"), ("bookTicker", "ok"), (None, "unrouted"),
        (None, "unrouted"), (None, "malformed"), ("trade", "malformed"), ("trade", "malformed"),
    ]


def test_normalize_frames(spark):
    routed = frames.route(frame_rows(spark))
    tr = frames.normalize_trades(routed).orderBy("trade_id").collect()
    assert [(r["trade_id"], r["side"], r["price"]) for r in tr] == [(1, "BUY", 100.0), (2, "SELL", 102.0)]
    assert tr[0]["event_time"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 5)
    k = frames.normalize_candles(routed).first()
    assert k["close_time"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 59) and k["is_closed"]
    q = frames.normalize_quotes(routed).first()
    assert (q["bid_price"], q["bid_qty"], q["ask_price"], q["ask_qty"]) == (99.5, 4.0, 100.0, 6.0)


def test_unwrap_frames(spark):
    got = frames.unwrap_frames(frame_rows(spark)).collect()
    assert got[0]["stream"] == "btcusdt@trade" and got[1]["stream"] == "" and got[6]["parsed"] is False
    assert got[6]["data"] is None and '"e":"trade"' in got[1]["data"]


def test_approximate_quantiles_against_exact_ranks(spark):
    facts = trades.facts_from_lake(spark.read.schema(schemas.LAKE_TRADES).parquet(f"{tables_dir('sf0.001')}/lake_trades.parquet"))
    approx = {(r["symbol"], r["day"]): r for r in analytics.approx_trade_size_quantiles(facts).collect()}
    groups = {}
    for r in facts.select("symbol", F.to_date("event_time").alias("day"), "quantity").collect():
        groups.setdefault((r["symbol"], r["day"]), []).append(r["quantity"])
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == approx[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (key, col)


def test_heavy_hitters_bounds(spark):
    routed = frames.route(spark.read.schema(schemas.WS_FRAMES).parquet(f"{tables_dir('odd')}/ws_frames.parquet"))
    got = {(r["day"], r["symbol"]): r["frames_estimate"] for r in frames.heavy_hitter_symbols(routed).collect()}
    ok = routed.filter("status = 'ok'").select(F.to_date("recv_time").alias("day"),
                                                frames.member("symbol", "string").alias("s"))
    exact = {}
    for r in ok.collect():
        exact[(r["day"], r["s"])] = exact.get((r["day"], r["s"]), 0) + 1
    totals = {}
    for (d, _), n in exact.items():
        totals[d] = totals.get(d, 0) + n
    for (d, s), n in exact.items():
        if n >= 0.02 * totals[d]:
            assert (d, s) in got
        if n < 0.01 * totals[d]:
            assert (d, s) not in got
        if (d, s) in got:
            assert abs(got[(d, s)] - n) <= 0.001 * totals[d]
