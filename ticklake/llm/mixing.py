"""Mix sources to target weights.

Each source gets a budget of words in proportion to its weight.  Documents
are ordered by a hash of their identity, and a source takes the documents
below a hash threshold, so a smaller budget always takes a subset of what a
larger one takes.  Thresholds come from histograms (words by source and hash
bucket); only the bucket in which a budget ends is counted again, in finer
buckets.  Nothing is sorted, and the counts combine on the map side, so a
source with a third of all rows costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import row_key, staged

#: Hash bits resolved by each of the two histograms.
BUCKET_BITS = 12


def targets(totals: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of (source, weight, source_size).

    The targets add up to all sizes and follow the weights, but none exceeds
    ``max_repeats`` times its source's size; what it can't take is shared out
    again by weight.  Equivalently there is one level L with
    ``target = min(cap, L * weight)``; it is found by passing the sources in
    the order in which they reach their cap.
    """
    by_fill = Window.orderBy("fill", "source")
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        totals.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("all_sizes", F.sum("source_size").over(Window.partitionBy()))
        .withColumn(
            "level",
            (F.col("all_sizes") - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / F.sum("weight").over(rest),
        )
    )
    everything = Window.partitionBy()
    reached = F.min_by("level", F.when(F.col("level") <= F.col("fill"), F.col("fill"))).over(everything)
    return (
        levels.withColumn("level", F.coalesce(reached, F.max("fill").over(everything)))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .drop("cap", "fill", "all_sizes", "level")
    )


def _digit(key: Column, place: int) -> Column:
    """The place-th group of bits of a key's hash, from the top."""
    return F.shiftrightunsigned(key, 64 - BUCKET_BITS * (place + 1)).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _boundary(histogram: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the bucket in which its budget ends and what is left of the budget there.

    histogram: (source, digit, words).  budgets: (source, budget).
    """
    before = Window.partitionBy("source").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    return (
        histogram.withColumn("below", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(budgets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("below") <= F.col("budget")) & (F.col("below") + F.col("words") > F.col("budget")))
        .select("source", "digit", (F.col("budget") - F.col("below")).alias("budget"), "words")
    )


def mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Say how many times the mix takes each document.

    docs: a table with ``doc_id``, ``text`` and ``source``; weights: (source,
    weight), weights above 0.  Adds ``mix_size``, ``mix_source_size``,
    ``mix_target`` and ``mix_copies`` (0 or more).  Reruns give the same rows.

    A null source is a source of its own.  Null ids are told apart by their
    texts; rows that repeat an id are taken together.  A source without a
    weight takes nothing.  Empty tables give empty tables.  Other columns stay,
    save those of the names added.
    """
    keyed = docs.drop("mix_source_size", "mix_target", "mix_copies").withColumn("mix_size", size).withColumn(
        "mix_hash", F.xxhash64(F.lit(seed), row_key(F.col("doc_id"), F.col("text")))
    )
    keys = staged(keyed.select("source", "mix_size", "mix_hash"), "mix-keys")
    totals = keys.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    weighted = totals.join(
        weights.select(F.col("source").alias("of"), F.col("weight").cast("double")), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")
    plan = staged(
        targets(weighted, max_repeats)
        .withColumn("full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("budget", F.col("target") - F.col("full") * F.col("source_size")),
        "mix-plan",
    )

    first = _boundary(
        keys.groupBy("source", _digit(F.col("mix_hash"), 0).alias("digit")).agg(F.sum("mix_size").alias("words")),
        plan.select("source", "budget"),
    ).select(F.col("source").alias("of"), F.col("digit").alias("high"), "budget")
    first = staged(first, "mix-boundary")
    inside = keys.join(
        first, F.col("source").eqNullSafe(F.col("of")) & (_digit(F.col("mix_hash"), 0) == F.col("high"))
    ).groupBy("source", _digit(F.col("mix_hash"), 1).alias("digit")).agg(F.sum("mix_size").alias("words"))
    second = _boundary(inside, first.select(F.col("of").alias("source"), "budget")).select(
        F.col("source").alias("of_low"),
        # The last bucket is taken when more than half of it fits.
        (F.col("digit") + F.when(F.col("budget") * 2 > F.col("words"), 1).otherwise(0)).alias("low"),
    )
    thresholds = staged(
        plan.join(first.drop("budget"), F.col("source").eqNullSafe(F.col("of")), "left")
        .join(second, F.col("source").eqNullSafe(F.col("of_low")), "left")
        .select(
            F.col("source").alias("mix_of"),
            F.col("source_size").alias("mix_source_size"),
            F.col("target").alias("mix_target"),
            F.col("full").alias("mix_full"),
            F.coalesce(F.col("high") * (1 << BUCKET_BITS) + F.coalesce("low", F.lit(0)), F.lit(0)).alias("mix_threshold"),
        ),
        "mix-thresholds",
    )
    place = _digit(F.col("mix_hash"), 0) * (1 << BUCKET_BITS) + _digit(F.col("mix_hash"), 1)
    return (
        keyed.join(thresholds, F.col("source").eqNullSafe(F.col("mix_of")), "left")
        .withColumn(
            "mix_copies",
            F.coalesce(F.col("mix_full") + F.when(place < F.col("mix_threshold"), 1).otherwise(0), F.lit(0)).cast("int"),
        )
        .drop("mix_hash", "mix_of", "mix_full", "mix_threshold")
    )


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): the sources by code point, null last, weigh 1 to ``cycle``, repeating."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", (place % cycle + 1).alias("weight"))
