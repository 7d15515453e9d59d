"""Remove lines that many sites share.

A line's spread is the number of distinct sites it occurs on.  A small
HyperLogLog sketch per line estimates it; sketches merge, so a line on a
third of all pages is combined on the map side.  Only lines whose estimate is
near the threshold have their sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.staging import row_key, staged

#: log2 of the registers of a sketch; its standard error is 1.04 / sqrt(2 ** bits).
SKETCH_BITS = 10


def _line_hashes(text: Column) -> Column:
    """Hashes of the distinct lines that hold a word."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line) hashes on ``min_sites`` or more distinct sites.  lines: (line, site), site never null."""
    error = 1.04 / 2 ** (SKETCH_BITS / 2)
    spread = staged(
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - 4 * error) - 1),
        "line-spread",
    )
    sure = F.col("sites") > min_sites * (1 + 4 * error) + 1
    counted = (
        lines.join(spread.where(~sure).select("line"), "line", "left_semi")
        .groupBy("line", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return spread.where(sure).select("line").union(counted.select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Cut lines found on ``min_sites`` or more sites out of every text; add ``lines_removed``.

    A null site counts as one site of its own.  Lines without a word always
    stay.  Null texts stay null; a text of boilerplate alone becomes empty.
    Rows are kept one for one, with all their columns.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    lines = staged(
        docs.select(
            key.alias("doc"),
            F.coalesce(F.xxhash64(F.when(F.col(site).isNotNull(), F.col(site))), F.lit(0)).alias("site"),
            F.explode(_line_hashes(F.col("text"))).alias("line"),
        ),
        "lines",
    )
    wide = staged(widespread_lines(lines.select("line", "site"), min_sites), "widespread-lines")
    cut = (
        lines.join(wide, "line", "left_semi")
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("line").alias("_cut"))
    )
    all_lines = F.split("text", "\n")
    kept = F.filter(all_lines, lambda line: ~F.array_contains("_cut", F.xxhash64(line)))
    return (
        docs.drop("lines_removed")
        .join(cut, key == F.col("_doc"), "left")
        .withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept))
        .withColumn("lines_removed", F.coalesce(F.size(all_lines) - F.size("_kept"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .drop("_doc", "_cut", "_kept")
    )
