"""Stored tables: what a rewrite keeps, removes and leaves behind, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from ticklake import session
from ticklake.operators import quarantine, trades
from ticklake.sources.lake import append_lake_batch, read_lake, read_table

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 3, 5, tzinfo=UTC)
ROWS = "symbol string, time timestamp, volume double"


def content(spark, table):
    return {(r["symbol"], r["time"].day, r["volume"]) for r in spark.table(table).collect()}


def test_lake_keeps_null_and_empty_symbols_apart(spark):
    path = session.fresh_work_dir(spark, "symbols")
    schema = read_table(spark, tables_dir("sf0.001"), "lake_trades").schema
    rows = [(None, s, "BUY", 1.0, 1.0, "1") for s in (None, "", "A")]
    batch = spark.createDataFrame(rows, schema).withColumn("date", F.lit(None).cast("date"))
    for _ in range(2):
        append_lake_batch(batch, path, 7)
    assert sorted((r["symbol"] is None, r["symbol"] or "") for r in read_lake(spark, path, schema).collect()) == [
        (False, ""), (False, "A"), (True, "")
    ]


def test_rows_are_passed_on_or_set_aside(spark):
    stored = read_table(spark, tables_dir("odd"), "lake_trades")
    checked = quarantine.split_feed(stored, trades.reject_reason(), session.fresh_work_dir(spark, "checked"))
    both = quarantine.valid_rows(checked).unionByName(quarantine.set_aside(checked).drop("reason"))
    assert both.exceptAll(stored).isEmpty() and stored.exceptAll(both).isEmpty()
    assert not quarantine.set_aside(checked).isEmpty()

