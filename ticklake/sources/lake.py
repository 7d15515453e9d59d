"""The Parquet lake: fixed-schema scans and idempotent, partitioned appends.

Feeds are appended to the lake partitioned by ``date`` (UTC) and
``symbol``.  Every append carries the id of the micro-batch that produced
it as a third, innermost partition level, and is written with dynamic
partition overwrite: a batch delivered again after a failure rewrites
exactly the partitions it wrote the first time instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ticklake import schemas
from ticklake.functions import parse_event_time, utc_date

BATCH_COLUMN = "batch_id"

#: Partition column that stands for the symbol.  An empty partition value is
#: read back as null, so the symbol itself stays in the files.
SYMBOL_PART = "symbol_part"
SYMBOL_PREFIX = "s-"


def symbol_part(symbol: Column | str) -> Column:
    """Partition value of a symbol: never empty, null for null."""
    return F.concat(F.lit(SYMBOL_PREFIX), symbol)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its fixed schema (no inference from footers)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def scan_lake_feed(spark: SparkSession, path: str, schema: StructType = schemas.LAKE_TRADES) -> DataFrame:
    """The whole history of one lake feed, read with its fixed schema."""
    return spark.read.schema(schema).parquet(path)


def with_trade_date(lake_trades: DataFrame) -> DataFrame:
    """Stored trades plus ``date``, the UTC date of their event time (null when invalid)."""
    return lake_trades.withColumn("date", utc_date(parse_event_time("event_time")))


PARTITION_TYPES = {"date": DateType(), SYMBOL_PART: StringType(), "topic": StringType()}


def _folders(partition_by: tuple[str, ...]) -> list[str]:
    return [SYMBOL_PART if c == "symbol" else c for c in partition_by]


def partitioned_schema(schema: StructType, partition_by: tuple[str, ...] = ("date", "symbol")) -> StructType:
    """``schema`` plus the partition columns, for reading a partitioned feed back."""
    folders = _folders(partition_by)
    fields = [f for f in schema.fields if f.name not in folders]
    parts = [StructField(c, PARTITION_TYPES[c], True) for c in folders]
    return StructType(fields + parts + [StructField(BATCH_COLUMN, LongType(), True)])


def append_lake_batch(batch: DataFrame, path: str, batch_id: int,
                      partition_by: tuple[str, ...] = ("date", "symbol")) -> None:
    """Append one micro-batch (with a ``date`` column) to the lake at ``path``.

    Rows land in ``date=/symbol_part=/batch_id=`` partitions.  Writing the same
    batch id again replaces that batch's partitions, so a retried batch
    adds nothing.  Files are clustered by partition before writing, so a
    batch writes one file per partition rather than one per task and
    partition.
    """
    folders = _folders(partition_by)
    if SYMBOL_PART in folders:
        batch = batch.withColumn(SYMBOL_PART, symbol_part("symbol"))
    (
        batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .hint("rebalance", *folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders, BATCH_COLUMN)
        .parquet(path)
    )


def read_lake(spark: SparkSession, path: str, schema: StructType,
              partition_by: tuple[str, ...] = ("date", "symbol")) -> DataFrame:
    """Read a partitioned feed back, without the batch id."""
    return spark.read.schema(partitioned_schema(schema, partition_by)).parquet(path).drop(BATCH_COLUMN, SYMBOL_PART)
