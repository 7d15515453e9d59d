"""Shared helpers: staged tables and the word rule.

A staged table is written once to the shared folder and read back.  It cuts
lineage, survives lost executors, and gives Spark a real size to plan with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import session

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of text sent to Python at a time; long texts make a batch large.
ROWS_PER_BATCH = "1000"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for jobs over long texts."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back."""
    path = session.fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(doc_id: Column, text: Column) -> Column:
    """A hashable identity of a document: its id, or its text where the id is null."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text))
