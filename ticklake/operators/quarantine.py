"""Check stored feeds before use.

Every row is written once, with the first rule it breaks: rows without a
reason pass on unchanged, the others are set aside.  Counts are taken from what
was written, so they match it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ticklake.functions import parse_candle_time

VALID, SET_ASIDE = "valid", "set_aside"


def candle_reject_reason() -> Column:
    """The first rule a stored candle update breaks, or null when it passes."""
    prices = [F.col(c).isNull() for c in ("open", "high", "low", "close")]
    return (
        F.when(F.col("symbol").isNull(), "null_symbol")
        .when(parse_candle_time("open_time").isNull(), "bad_open_time")
        .when(F.col("interval").isNull(), "null_interval")
        .when(F.col("is_closed").isNull(), "null_is_closed")
        .when(prices[0] | prices[1] | prices[2] | prices[3], "null_price")
        .when(F.col("volume").isNull(), "null_volume")
    )


def quote_reject_reason() -> Column:
    """The first rule a stored quote breaks, or null when it passes."""
    return F.when(F.col("symbol").isNull(), "null_symbol").when(
        F.col("bid_price").isNull() | F.col("ask_price").isNull(), "null_price"
    )


def split_feed(rows: DataFrame, reason: Column, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, valid ones and those set aside apart, and read them back with ``reason``."""
    checked = rows.withColumn("reason", reason)
    verdict = F.when(F.col("reason").isNull(), VALID).otherwise(SET_ASIDE)
    checked.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(path)
    schema = StructType(checked.schema.fields).add("verdict", StringType())
    return rows.sparkSession.read.schema(schema).parquet(path)


def valid_rows(checked: DataFrame) -> DataFrame:
    """The rows that broke no rule, as they were."""
    return checked.filter(F.col("verdict") == VALID).drop("reason", "verdict")


def set_aside(checked: DataFrame) -> DataFrame:
    """The rows that broke a rule, with their reason."""
    return checked.filter(F.col("verdict") == SET_ASIDE).drop("verdict")


def reason_counts(checked: DataFrame, feed: str) -> DataFrame:
    """(feed, reason, row_count); the reason of valid rows is null."""
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(feed).alias("feed"), "reason", "row_count"
    )
