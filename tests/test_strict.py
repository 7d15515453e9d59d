"""Texts that look almost right: ids, decimals, frames and broker values.  All of them are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import json_decimal_text, one_json_object, parse_id, trimmed
from ticklake.operators import analytics, decode, frames
from ticklake.streaming import feeds


def column(spark, texts, expression):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["x"] for r in rows.select("i", expression(F.col("t")).alias("x")).orderBy("i").collect()]


def test_ids_and_decimals_end_where_the_text_ends(spark):
    assert column(spark, ["123", "123\n", " 1", "", None], parse_id) == [123, None, None, None, None]
    assert column(spark, ["1.5", "1.5\n", "01", "-0.5e3"], json_decimal_text) == [True, False, False, True]
    assert column(spark, ["\t btc \n", "a b"], trimmed) == ["btc", "a b"]


def test_one_json_object(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "1", "", "null", None, '{"a":', "{'a':1}", '{"a":NaN}']
    texts += ['{"a":1}]', '{"a":1}]} x', '{"a":1}} x', '{"a":1}\u00a0']
    assert column(spark, texts, one_json_object) == [True, True] + [False] * 15


def trade_frame(**changes):
    data = {"e": "trade", "E": 1709510400000, "s": "AAAUSDT", "t": 1, "p": "1.5", "q": "2", "T": 1, "m": True} | changes
    return json.dumps({"stream": "aaausdt@trade", "data": data})


def test_frames_with_impossible_times_are_tagged(spark):
    texts = [trade_frame(), trade_frame(E=2**63 - 1), trade_frame(p="1.5\n"), trade_frame() + " x"]
    rows = spark.createDataFrame([(None, i, t) for i, t in enumerate(texts)], "recv_time timestamp, conn_id long, frame string")
    routed = frames.route(rows)
    assert [r["status"] for r in routed.orderBy("conn_id").collect()] == ["ok"] + ["malformed"] * 3
    assert frames.normalize_trades(routed).count() == 1


def test_the_last_member_of_a_name_counts(spark):
    texts = [trade_frame().replace('"e": "trade"', '"e": 5, "\\u0065": "trade"'), trade_frame().replace('"p": "1.5"', '"p": "1.5", "p": "x"'),
             trade_frame() + "\u00a0", trade_frame() + "]", " " + trade_frame() + "\r\n"]
    rows = spark.createDataFrame([(None, i, t) for i, t in enumerate(texts)], "recv_time timestamp, conn_id long, frame string")
    got = [(r["feed"], r["status"]) for r in frames.route_frames(rows).orderBy("conn_id").collect()]
    assert got == [("trade", "ok"), ("trade", "malformed"), (None, "malformed"), (None, "malformed"), ("trade", "ok")]


def records(spark, values):
    rows = [(b"k", v.encode(), schemas.TOPIC_TRADES, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1709510400))
    )


def test_broker_values_keep_kinds_and_spelling(spark):
    values = ['{"symbol":"A","trade_id":4739402314,"price":1.5}', '{"symbol":true,"trade_id":1.50e3,"price":"1.5"}',
              '{"symbol":["A"],"trade_id":{"a":1}}', '{"symbol":"A"} junk', '{"price":"NaN"}']
    got = [(r["symbol"], r["trade_id"], r["price"]) for r in decode.decode_records(records(spark, values)).orderBy("offset").collect()]
    assert got[:4] == [("A", "4739402314", 1.5), (None, "1.50e3", None), (None, None, None), (None, None, None)]
    assert got[4][2] != got[4][2]
    counts = decode.decode_failure_counts(records(spark, values)).collect()
    assert [(r["records"], r["undecodable"], r["incomplete"]) for r in counts] == [(5, 1, 4)]


def test_numbers_keep_their_text(spark):
    ids = ['{"x":{"trade_id":9.5},"trade_id":2.50}', '{"trade\\u005fid":-0}', '{"trade_id":1E+05}', '{"trade_id":"0\\"1.50, 2"}', '{"symbol":"a 1\\\\","trade_id":10000000000000000000000}',
           '{"trade_id":1,"trade_id":2.0}', '{"trade_id":[1.0]}', '{"symbol":"' + "9" * 300_000 + '","trade_id":7}', '{"trade_id":01}', '{"trade_id":-}']
    got = [r["trade_id"] for r in decode.decode_records(records(spark, ids)).orderBy("offset").collect()]
    assert got == ["2.50", "-0", "1E+05", '0"1.50, 2', "1" + "0" * 22, "2.0", None, "7", None, None]


def test_distinct_trades_are_exact_on_quiet_days(spark):
    rows = spark.createDataFrame([("A", str(i % 5)) for i in range(9)], "symbol string, trade_id string").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1709510400))
    )
    assert [(r["records"], r["distinct_trades"]) for r in analytics.approx_distinct_trades(rows).collect()] == [(9, 5)]


def test_feeds_end_together(spark):
    def start():
        return spark.readStream.format("rate").load().writeStream.format("noop").start()

    start().stop()
    live = [start(), start()]
    feeds.run_all(live, timeout_seconds=2)
    assert not any(q.isActive for q in live)
    first, second = start(), start()
    second.stop()
    feeds.run_all([first, second])
    assert not first.isActive
