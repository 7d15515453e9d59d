"""Deal documents uniformly at random into shards of exact sizes.

Three steps, as if every input partition shuffled its cards and dealt them:

1. A communication matrix says how many rows each partition sends to each
   shard.  Its rows are drawn from the multivariate hypergeometric law, which
   is the law that these counts have under a uniform random shuffle, so shard
   sizes are exact and no row is favoured.
2. Each partition permutes its rows and sends them by those counts.
3. Each shard permutes what it got, which gives every row its slot.

Partitions and shards are worked on in blocks of bounded size.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a partition, and of a block of a shard, that one task permutes.
ROWS_PER_BLOCK = 100_000


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` cards are good, drawn without replacement.

    Inversion that starts at the most likely count and walks outwards, so the
    work grows with the spread of the count and not with the count.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    p_up = p_down = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - p_up
    up = down = mode
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard; shard sizes differ by one at most."""
    rng = random.Random(seed)
    total = sum(rows)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        sent, others = [], sum(free)
        for s in range(shards):
            others -= free[s]
            sent.append(hypergeometric(rng, free[s], others, n))
            n -= sent[-1]
        free = [f - x for f, x in zip(free, sent, strict=True)]
        matrix.append(sent)
    return matrix


def _numbered(docs: DataFrame) -> DataFrame:
    """(_row, _also, _copy, _own): every row as a struct, with two hashes of it and a number among its equals.

    Equal rows are counted and written out again, so no task gathers them.
    """
    own = F.struct(*docs.columns)
    # A hash passes over nulls; field names in the second one tell which fields hold the values.
    rows = docs.groupBy(F.xxhash64(own).alias("_row"), F.xxhash64(F.to_json(own)).alias("_also")).agg(
        F.count(F.lit(1)).alias("_times"), F.first(own).alias("_own")
    )
    if (rows.agg(F.max("_times")).first()[0] or 0) > ROWS_PER_BLOCK:
        runs = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1, F.lit(ROWS_PER_BLOCK).cast("long")))
        rows = rows.withColumn("_from", runs).repartition("_row", "_also", "_from")
    else:
        rows = rows.withColumn("_from", F.lit(0).cast("long"))
    last = F.least(F.col("_from") + ROWS_PER_BLOCK, "_times") - 1
    return rows.select("_row", "_also", F.explode(F.sequence("_from", last)).alias("_copy"), "_own")


def shard(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most.  Reruns over the same rows agree.
    Rows are told apart by all their columns and equal rows by a number, so
    copies of a row are dealt independently of each other, as are rows that
    share an id or have none.  Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    blocks = max(1, math.ceil(docs.count() / ROWS_PER_BLOCK))
    key = ("_row", "_also", "_copy")
    dealt = _numbered(docs).withColumns(
        {
            "_part": F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(blocks)).cast("int"),
            "_first": F.xxhash64(F.lit(seed + 1), *key),
            "_second": F.xxhash64(F.lit(seed + 2), *key),
        }
    )
    counts = {r["_part"]: r["count"] for r in dealt.groupBy("_part").count().collect()}
    matrix = communication_matrix([counts.get(p, 0) for p in range(blocks)], shards, seed)
    ends = []
    for p, sent in enumerate(matrix):
        ends.append({"_of": p, "_ends": list(accumulate(sent))})
    sends = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<_of:int,_ends:array<bigint>>>"))
    )

    place = F.row_number().over(Window.partitionBy("_part").orderBy("_first", *key))
    sent = (
        dealt.withColumn("_place", place)
        .join(sends, F.col("_part") == F.col("_of"))
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
        .withColumn("_block", F.pmod(F.shiftrightunsigned("_second", 40), F.lit(blocks)).cast("int"))
        .drop("_of", "_ends", "_place", "_part", "_first")
    )
    starts = (
        sent.groupBy("shard", "_block")
        .count()
        .select(
            F.col("shard").alias("_to"),
            F.col("_block").alias("_in"),
            (F.sum("count").over(Window.partitionBy("shard").orderBy("_block")) - F.col("count")).alias("_start"),
        )
    )
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_second", *key)) - 1
    return (
        sent.withColumn("slot", within)
        .join(starts, (F.col("shard") == F.col("_to")) & (F.col("_block") == F.col("_in")))
        .withColumn("slot", (F.col("slot") + F.col("_start")).cast("long"))
        .select("_own.*", "shard", "slot")
    )
