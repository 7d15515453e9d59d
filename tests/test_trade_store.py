"""The trade store answers as the lake does, reads only the days it shows, and changes all at once."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import same_rows
from tests.conftest import tables_dir
from ticklake import schemas, session
from ticklake.operators import bars, trades
from ticklake.plans import jobs, trade_store
from ticklake.sources import snapshots

UTC = dt.timezone.utc
ALL = dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 31, tzinfo=UTC)


def row(trade_id, time, quantity=1.0, symbol="A"):
    return (time and f"2024-03-{time}.000000", symbol, "BUY", 2.0, quantity, str(trade_id))


def test_store_follows_the_lake(spark):
    lake = session.fresh_work_dir(spark, "growing-lake")

    def check():
        store = trade_store.open_store(spark, lake)
        facts = trades.facts_from_lake(spark.read.schema(schemas.LAKE_TRADES).parquet(lake))
        assert same_rows(store.facts(*ALL).collect(), facts.collect())[0]
        assert same_rows(store.bars(*ALL).collect(), bars.trade_bars(facts).collect())[0]
        return store

    def append(*rows, mode="append"):
        spark.createDataFrame(rows, schemas.LAKE_TRADES).coalesce(1).write.mode(mode).parquet(lake)

    append(row(1, "05 10:00:00"), row(2, "06 10:00:00"), row(3, "07 10:00:00"), row("x", None))
    first = check()
    assert check()[2:] == first[2:]
    append(row(2, "05 09:00:00", 5.0), row(3, "08 10:00:00"), row(4, "09 00:00:00", symbol=""))
    second = check()
    assert {d: w for d, w in second.facts_version.days.items() if d == "2024-03-07"}.items() <= first.facts_version.days.items()
    assert "2024-03-06" not in second.facts_version.days and "2024-03-08" not in second.facts_version.days
    assert first.facts(*ALL).count() == 3
    append(row(9, "05 10:00:00"), mode="overwrite")
    assert list(check().facts_version.days) == ["2024-03-05"]
    append(mode="overwrite")
    assert not check().facts_version.days


PANELS = [jobs.vwap_volume_series, jobs.buy_sell_series, jobs.trade_count_in_range, jobs.symbol_day_stats, jobs.recent_vwap,
          jobs.daily_summary, jobs.buy_sell_imbalance]


@pytest.mark.parametrize("panel", PANELS)
def test_panels_open_only_their_days(spark, panel):
    files = panel(spark, tables_dir("sf0.001")).inputFiles()
    assert {f.split("date=")[1][:10] for f in files} in ({"2024-03-05"}, {"2024-03-10"})


def test_the_second_of_two_writers_fails(spark, tmp_path):
    root, schema = str(tmp_path / "table"), schemas.columns("n BIGINT")
    rows = spark.sql("SELECT 1L n, date'2024-03-05' date UNION ALL SELECT 2L, null")
    start = snapshots.current(spark, root)
    one = snapshots.replace_days(rows, root, start, None, ("n",), {"by": "one"})
    with pytest.raises(snapshots.Conflict):
        snapshots.replace_days(rows, root, start, None, ("n",))
    assert snapshots.current(spark, root) == one and one.notes == {"by": "one"}
    two = snapshots.replace_days(rows.filter("n = 0"), root, one, [None], ("n",))
    assert [tuple(r) for r in snapshots.read(spark, root, schema, two).collect()] == [(1, dt.date(2024, 3, 5))]
    assert snapshots.read(spark, root, schema, one).count() == 2
