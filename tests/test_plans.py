"""Physical plans: predicates reach the scan, and the hot paths stay in the JVM."""

from __future__ import annotations

from tests.conftest import tables_dir
from ticklake.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candle_series_pushes_symbol_and_time_to_scan(spark):
    p = plan(jobs.candle_series(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(open_time)" in p or "GreaterThanOrEqual(open_time" in p
    assert "In(symbol" in p


def test_spread_series_pushes_time_to_scan(spark):
    p = plan(jobs.spread_series(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(event_time" in p and "In(symbol" in p


def test_trade_bars_reads_only_needed_columns(spark):
    p = plan(jobs.vwap_volume_series(spark, tables_dir("sf0.001")))
    assert "In(symbol" in p
    assert "ReadSchema: struct<symbol:string,time:timestamp,vwap:double,buy_volume:double,sell_volume:double>" in p
    p = plan(jobs.trade_bars(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<event_time:string,symbol:string,side:string,price:double,quantity:double,trade_id:string>" in p


def test_hot_paths_have_no_python_evaluation(spark):
    for job in (jobs.trade_bars, jobs.fact_trades, jobs.ohlcv_bars, jobs.spread_bars, jobs.trade_quote_asof,
                jobs.activity_sessions, jobs.route_frames, jobs.decode_records, jobs.rolling_vwap_15m):
        p = plan(job(spark, tables_dir("sf0.001")))
        assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p, job.__name__


def test_facts_aggregate_partially_before_the_shuffle(spark):
    p = plan(jobs.fact_trades(spark, tables_dir("sf0.001")))
    assert p.count("SortAggregate") + p.count("HashAggregate") >= 2
