"""Jobs whose results are checked against other jobs, or value by value."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.conftest import tables_dir
from ticklake import schemas
from ticklake.operators import analytics, bars, decode
from ticklake.operators.candles import OHLCV_BARS_SQL
from ticklake.plans import jobs
from ticklake.sources.lake import read_table


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_published_records_decode_to_the_stored_rows(spark, data):
    records = jobs.publish_records(spark, tables_dir(data))
    for topic, name in ((schemas.TOPIC_TRADES, "lake_trades"), (schemas.TOPIC_KLINES, "lake_klines"), (schemas.TOPIC_QUOTES, "lake_quotes")):
        stored = read_table(spark, tables_dir(data), name)
        fields = decode.MESSAGE_SCHEMAS[topic].fieldNames()
        ok, why = same_rows(decode.decode_messages(records, topic).select(fields).collect(), stored.select(fields).collect())
        assert ok, f"{name}: {why}"
    assert records.filter(F.col("key").isNull()).isEmpty()


def test_lag_quantiles_are_values_of_their_rank(spark):
    folder, lags = tables_dir("sf0.001"), defaultdict(list)
    for r in analytics.trade_lags(jobs._topic_trade_records(spark, folder)).select("symbol", "lag_ms").collect():
        lags[r["symbol"]].append(r["lag_ms"])
    got = jobs.approx_lag_quantiles(spark, folder).collect()
    assert len(got) == len(lags)
    for r in got:
        own = sorted(lags[r["symbol"]])
        assert (r["records"], r["p50_ms"], r["p95_ms"], r["p99_ms"]) == (len(own), *[own[math.ceil(p * len(own)) - 1] for p in (0.5, 0.95, 0.99)])


def test_a_refresh_shows_every_panel(spark):
    folder = tables_dir("sf0.001")
    shown = defaultdict(list)
    for r in jobs.dashboard_refresh(spark, folder).orderBy("panel", "place").collect():
        shown[r["panel"]].append(json.loads(r["content"]))
    for panel in (jobs.candle_series, jobs.vwap_volume_series, jobs.total_volume, jobs.last_price, jobs.buy_sell_imbalance, jobs.list_symbols):
        want = [json.loads(r[0]) for r in panel(spark, folder).select(F.to_json(F.struct("*"))).collect()]
        assert [list(r) for r in shown[panel.__name__]] == [list(r) for r in want]
        numbers = [[v for v in r.values() if isinstance(v, float)] for r in shown[panel.__name__]]
        assert numbers == [pytest.approx([v for v in r.values() if isinstance(v, float)]) for r in want]
