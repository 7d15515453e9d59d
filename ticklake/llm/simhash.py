"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it set, so similar texts differ in few bits.  Fingerprints within
a given distance are linked, and linked documents form groups.

Fingerprints are compared within buckets: 64 bits are cut into blocks, and two
fingerprints that differ in at most d bits agree on all but d blocks.  Within a
bucket, bits are stored in planes (one array for bit 0 of all fingerprints, one
for bit 1, ...), so one machine operation compares a bit of 64 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.staging import staged

#: Seed of the shingle hashes.
SEED = 42
#: Blocks beyond the distance: with d + 2 blocks, buckets share two blocks.
SHARED_BLOCKS = 2
#: Buckets up to this size are compared pair by pair, many buckets at once.
SMALL_BUCKET = 16
#: Planes compared before looking whether a whole block of fingerprints is out of reach.
PLANES_PER_LOOK = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text over its word shingles, ASCII letters in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    cuts = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in cuts], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, *others: str) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed long; other columns may follow."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"), *others)


def near(planes: np.ndarray, pivot: int, distance: int) -> np.ndarray:
    """Which fingerprints differ from ``pivot`` in at most ``distance`` bits, packed like a plane.

    planes: 64 rows of bits, packed 64 to a word.  The differences of all
    fingerprints are counted at once in binary: bit k of every count lies in
    ``counts[k]``, and a carry runs from one to the next.  Counts that leave
    the counters stay marked in ``beyond``; once all are, the rest is skipped.
    """
    width = (distance + 1).bit_length()
    counts = np.zeros((width, planes.shape[1]), dtype=np.uint64)
    # Start the counts so that the first one beyond the distance overflows.
    spare = (1 << width) - 1 - distance
    for k in range(width):
        if spare >> k & 1:
            counts[k] = ~np.uint64(0)
    beyond = np.zeros(planes.shape[1], dtype=np.uint64)
    for b in range(64):
        carry = ~planes[b] if pivot >> b & 1 else planes[b]
        for k in range(width):
            counts[k], carry = counts[k] ^ carry, counts[k] & carry
        beyond |= carry
        if b % PLANES_PER_LOOK == PLANES_PER_LOOK - 1 and (beyond == ~np.uint64(0)).all():
            break
    return ~beyond


def link_bucket(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (as positions) that join the same fingerprints as all pairs within ``distance`` do.

    Members take turns as pivot and are compared with the whole bucket.  A
    pair needs a pivot only if nothing has joined its ends yet, so members of
    the largest group need no turn, and a bucket of near copies of one text
    ends after a few.
    """
    n = len(bits)
    padded = np.zeros(-(-n // 64) * 64, dtype="<u8")
    padded[:n] = bits
    spread = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(spread.T, axis=1, bitorder="little")).view(np.uint64)
    group, turn, links = np.arange(n), np.zeros(n, dtype=bool), []
    while True:
        sizes = np.bincount(group, minlength=n)
        waiting = np.flatnonzero(~turn & (group != sizes.argmax()))
        if not len(waiting):
            return links
        pivot = int(waiting[0])
        turn[pivot] = True
        close = np.unpackbits(near(planes, int(bits[pivot]), distance).view(np.uint8), bitorder="little")[:n]
        joined = np.unique(group[np.flatnonzero(close)])
        for other in joined[joined != group[pivot]]:
            links.append((pivot, int(other)))
        group[np.isin(group, joined)] = joined[0]


def _links(distance: int):
    """Compares the buckets of a partition; rows are (bucket, bits), sorted by bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns) for batch in batches]
        if not columns:
            return
        bucket, node = (np.concatenate(c) for c in zip(*columns, strict=True))
        bits = node.view(np.uint64)
        first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        sizes = np.diff(np.append(first, len(bucket)))
        left, right = [], []
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        for step in range(1, SMALL_BUCKET):
            same = small[step:] & (bucket[step:] == bucket[:-step])
            at = np.flatnonzero(same)
            at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
            left.append(node[at])
            right.append(node[at + step])
        for k in np.flatnonzero(sizes > SMALL_BUCKET):
            own = slice(first[k], first[k] + sizes[k])
            pairs = np.array(link_bucket(bits[own], distance), dtype=np.int64).reshape(-1, 2)
            left.append(node[own][pairs[:, 0]])
            right.append(node[own][pairs[:, 1]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])

    return compare


def link_groups(marks: DataFrame, distance: int) -> DataFrame:
    """(of, root, component_id) for every fingerprint ``of`` in marks (doc_id, bits, ...).

    root names the group by one of its fingerprints, component_id by its smallest doc_id.
    """
    # Equal fingerprints are one node, however many documents have them.
    nodes = staged(marks.groupBy("bits").agg(F.min("doc_id").alias("doc")), "fingerprint-nodes")
    blocks = distance + SHARED_BLOCKS
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]

    def mask(chosen: tuple[int, ...]) -> int:
        ones = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
        return ones - (1 << 64) if ones >> 63 else ones

    keys = [
        F.xxhash64(F.lit(n), F.col("bits").bitwiseAND(F.lit(mask(chosen))))
        for n, chosen in enumerate(combinations(range(blocks), SHARED_BLOCKS))
    ]
    links = (
        nodes.select(F.explode(F.array(*keys)).alias("bucket"), "bits")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_links(distance), "a long, b long")
    )
    rooted = nodes.join(connected_components(links), F.col("bits") == F.col("node"), "left")
    rooted = staged(rooted.select(F.col("bits").alias("of"), F.coalesce("root", "bits").alias("root"), "doc"), "fingerprint-groups")
    return rooted.drop("doc").join(rooted.groupBy("root").agg(F.min("doc").alias("component_id")), "root")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, bits, component_id): every document's fingerprint and group.

    Fingerprints within ``distance`` bits are linked; component_id is the
    smallest doc_id that links reach, the document itself included.  Null and
    empty texts have fingerprint 0 and are linked like any others.  Rows are
    judged by their own text, also where they share an id or have none; in a
    group without any id, component_id is null.  An empty table gives an
    empty table.
    """
    marks = staged(fingerprints(docs, shingle), "fingerprints")
    return marks.join(link_groups(marks, distance), F.col("bits") == F.col("of")).select("doc_id", "bits", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """docs with one row of each group: that with the smallest id.

    Rows without an id come after all others.  Of rows that repeat both id and
    text, one stays.
    """
    row = F.xxhash64("doc_id", "text")
    marks = staged(fingerprints(docs.select("doc_id", "text", row.alias("row")), shingle, "row"), "fingerprints")
    rows = marks.join(link_groups(marks, distance), F.col("bits") == F.col("of")).select("root", "doc_id", "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.groupBy("root").agg(F.min(order)["row"].alias("first"))
    times = rows.groupBy("row").agg(F.count(F.lit(1)).alias("times")).join(first, F.col("row") == F.col("first"), "left")
    changed = staged(times.withColumn("stays", F.col("first").isNotNull()).where("not stays or times > 1"), "near-copies")
    repeated = changed.where("stays")

    same = F.xxhash64("docs.doc_id", "docs.text") == F.col("changed.row")
    kept = docs.alias("docs").join(changed.alias("changed"), same, "left_anti")
    if repeated.isEmpty():
        return kept
    one = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("one")
    return kept.union(docs.alias("docs").join(repeated.alias("changed"), same, "left_semi").groupBy(row).agg(one).select("one.*"))
