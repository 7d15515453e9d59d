"""From raw documents to shuffled training shards, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table, which is
written and read again as the next stage's docs.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import decontaminate, mixing, quality, sharding, simhash, staging

SHARDS = 8


def _whole(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns an operator needs, beside the whole row: no name it adds can clash with the row's own."""
    return docs.select(F.struct("*").alias("whole_row"), *needed)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the fixed limits or the learned rules reject."""
    labels = staging.prepare(spark).read.parquet(f"{tables_dir}/labels.parquet")
    return quality.judge(_whole(docs, "doc_id", "text"), labels).where("kept").select("whole_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    staging.prepare(spark)
    return simhash.keep_one(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = staging.prepare(spark).read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontaminate.remove_leaked(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights; a document taken twice is there twice."""
    staging.prepare(spark)
    rows = _whole(docs, "doc_id", "text", "source")
    mixed = mixing.mix(rows, staging.word_count(F.col("text")), mixing.cycling_weights(docs))
    return mixed.select(F.explode(F.array_repeat("whole_row", F.col("mix_copies"))).alias("whole_row")).select("whole_row.*")


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts; adds shard and slot."""
    staging.prepare(spark)
    rows = _whole(docs.drop("shard", "slot"), "doc_id")
    return sharding.shard(rows, SHARDS).select("whole_row.*", "shard", "slot")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaked),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staging.staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
