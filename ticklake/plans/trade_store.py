"""Trade facts and one-minute bars kept beside a lake, so that panels needn't read its history.

The store holds every trade of the lake's files up to a recorded time.  Before a
panel reads it, files that came later are merged in: their trades compete with the
stored copies of the same trades, and only the days that change are written again.
A panel then opens only the days it shows.

The lake is append-only.  If a file that the store has read was changed or removed,
the store is built anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas, session
from ticklake.functions import utc_date
from ticklake.operators import bars as bar_ops
from ticklake.operators import trades as trade_ops
from ticklake.sources import snapshots

#: Part of the store's folder; a new one starts new stores when what they hold changes.
LAYOUT = "1"


class TradeStore(NamedTuple):
    """One version of the stored facts and bars."""

    spark: SparkSession
    root: str
    facts_version: snapshots.Version
    bars_version: snapshots.Version

    def facts(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Facts of the days from ``start`` to ``end``."""
        return self._days("facts", schemas.FACT_TRADES, self.facts_version, start, end)

    def bars(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """One-minute bars of the days from ``start`` to ``end``."""
        return self._days("bars", schemas.TRADE_BARS, self.bars_version, start, end)

    def _days(self, name: str, schema, version: snapshots.Version, start: dt.datetime, end: dt.datetime) -> DataFrame:
        first, last = (t.astimezone(dt.timezone.utc).date() for t in (start, end))
        return snapshots.read(self.spark, f"{self.root}/{name}", schema, version, lambda day: first <= day <= last).drop("date")


def _files_until(lake: DataFrame, through: int | None) -> tuple[int | None, str]:
    """The time of the newest lake file (microseconds), and a mark of all files up to ``through``."""
    files = lake.select("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time").alias("changed")).distinct()
    known = F.when(F.lit(True) if through is None else F.col("changed") <= through, F.xxhash64("file_path", "file_size", "changed"))
    row = files.agg(F.max("changed"), F.count(known), F.bit_xor(known)).first()
    return row[0], f"{row[1]}:{row[2]}"


def _dated(facts: DataFrame) -> DataFrame:
    return facts.select(*trade_ops.FACT_COLUMNS, utc_date("event_time").alias("date"))


def _build(spark: SparkSession, lake: DataFrame, root: str, facts: snapshots.Version, bars: snapshots.Version, notes: dict) -> TradeStore:
    order = ("symbol", "event_time", "trade_id")
    facts = snapshots.replace_days(_dated(trade_ops.facts_from_lake(lake)), f"{root}/facts", facts, None, order, notes)
    return _with_bars(spark, root, facts, bars, None)


def _with_bars(spark: SparkSession, root: str, facts: snapshots.Version, bars: snapshots.Version, days: list[dt.date] | None) -> TradeStore:
    """Bring the bars of some days (None: all) up to the stored facts."""
    rows = snapshots.read(spark, f"{root}/facts", schemas.FACT_TRADES, facts, None if days is None else set(days).__contains__)
    rows = bar_ops.trade_bars(rows).withColumn("date", utc_date("time"))
    notes = {"facts": facts.number}
    return TradeStore(spark, root, facts, snapshots.replace_days(rows, f"{root}/bars", bars, days, ("symbol", "time"), notes))


def _merge(spark: SparkSession, arrived: DataFrame, root: str, facts: snapshots.Version, bars: snapshots.Version, notes: dict) -> TradeStore:
    """Merge later files: find the stored copies of their trades, and rewrite the days that lose or gain a trade."""
    incoming = trade_ops.facts_from_lake(arrived).checkpoint()
    stored = snapshots.read(spark, f"{root}/facts", schemas.FACT_TRADES, facts)
    key = list(schemas.FACT_KEY)
    held = stored.join(incoming.select(*key), key, "left_semi").select(*trade_ops.FACT_COLUMNS)
    winners = trade_ops.earliest_per_key(held.unionByName(incoming)).checkpoint()
    changed = winners.exceptAll(held).unionByName(held.exceptAll(winners)).select(utc_date("event_time").alias("date")).distinct()
    days = [r["date"] for r in changed.collect()]
    own_days = snapshots.read(spark, f"{root}/facts", schemas.FACT_TRADES, facts, set(days).__contains__)
    kept = own_days.join(winners.select(*key), key, "left_anti")
    rows = kept.select(*trade_ops.FACT_COLUMNS, "date").unionByName(_dated(winners).filter(F.col("date").isin(days)))
    facts = snapshots.replace_days(rows, f"{root}/facts", facts, days, ("symbol", "event_time", "trade_id"), notes)
    return _with_bars(spark, root, facts, bars, days)


def open_store(spark: SparkSession, lake_path: str) -> TradeStore:
    """The store of a trade lake, with everything that the lake holds now."""
    name = hashlib.sha256(f"{LAYOUT} {lake_path}".encode()).hexdigest()[:16]
    root = f"{session.checkpoint_root(spark)}/ticklake/trade-store/{name}"
    lake = spark.read.schema(schemas.LAKE_TRADES).parquet(lake_path)
    facts, bars = (snapshots.current(spark, f"{root}/{part}") for part in ("facts", "bars"))
    through = facts.notes.get("through")
    newest, mark = _files_until(lake, through)
    if not facts.number or mark != facts.notes["files"]:
        return _build(spark, lake, root, facts, bars, {"through": newest, "files": _files_until(lake, newest)[1]})
    if newest is not None and (through is None or newest > through):
        later = F.unix_micros("_metadata.file_modification_time") > (through or 0)
        return _merge(spark, lake.filter(later), root, facts, bars, {"through": newest, "files": _files_until(lake, newest)[1]})
    if bars.notes.get("facts") != facts.number:
        return _with_bars(spark, root, facts, bars, None)
    return TradeStore(spark, root, facts, bars)
