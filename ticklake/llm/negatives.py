"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

A score is the inner product of two integer vectors.  Most pairs are ruled out
without computing it.  Every vector is stored with its length and its angles to a
few reference directions.  The angle between two vectors is at least the
difference of their angles to any reference, and at most the sum (on a sphere,
angles obey the triangle inequality), so a cosine lies in a known interval; times
the lengths, it bounds the score.

Vectors are stored in windows: rows of one label that lie next to each other by
nearest reference and angle.  Anchors come in blocks of a fixed size, each of
which meets all windows once for its positives and once for its negatives.  Only
windows whose bounds overlap what an anchor still looks for get integer scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake import session
from ticklake.llm.staging import staged

REFERENCES = 16
#: Rows among which the reference directions are chosen.  They decide how much is skipped, never what is found.
SAMPLE = 2048
ROWS_PER_WINDOW = 512
#: Anchors that are searched at a time: all that is collected and broadcast at once.
ANCHORS_PER_BLOCK = 16_384
#: Searches that are compared with a window at a time.
SEARCHES_AT_ONCE = 1024
#: One window in so many is searched first, so that the others are measured against good results.
FIRST_SHARE = 32
#: Longer vectors take no part, so that a hundred times a score fits a long.
LONGEST = 2.0**28
#: Beyond every score.
NO_LIMIT = 1 << 62
#: Finds that a task gathers before it drops all but the best.
GATHERED = 1 << 20
#: Room for rounding in angles and lengths.
SLACK = 1e-6

WINDOW = (
    "label long, ids array<long>, data binary, first boolean, shortest double, longest double, "
    "nearest array<double>, farthest array<double>"
)


class Searches(NamedTuple):
    """What to look for: one entry for each anchor, or for each of its positives.

    owner: row of ``vectors``; low, high: scores that count; floor: the score
    that a new find must reach to be among the best.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    floor: np.ndarray


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and angles to every reference; a zero vector has right angles."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    cosines = (vectors @ references.T) / np.maximum(lengths, 1)[:, None]
    return lengths, np.arccos(np.clip(cosines, -1, 1))


def choose_references(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors far from one another: each next one is the row farthest from those before."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    unit = vectors[lengths > 0] / lengths[lengths > 0, None]
    chosen, closest = [], np.full(len(unit), -2.0)
    while len(unit) and len(chosen) < REFERENCES:
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, unit @ unit[chosen[-1]])
        if closest.min() > 1 - SLACK:
            break
    return unit[np.array(chosen, dtype=int)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def windows(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Rows (id, label, x) in windows of one label and similar angles, with bounds on lengths and angles."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(references):
                _, angles = _angles(_matrix(batch.column("x")), references)
                nearest = angles.argmin(axis=1)
                batch = batch.append_column("reference", pa.array(nearest, pa.int32()))
                yield batch.append_column("angle", pa.array(angles[np.arange(len(angles)), nearest]))
            elif len(batch):
                batch = batch.append_column("reference", pa.array(np.zeros(len(batch)), pa.int32()))
                yield batch.append_column("angle", pa.array(np.zeros(len(batch))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def window(part: pa.Table) -> dict:
            x = _matrix(part.column("x").combine_chunks())
            lengths, angles = _angles(x, references)
            return {
                "label": part.column("label")[0].as_py(), "ids": part.column("id").to_pylist(), "data": x.astype("<i8").tobytes(),
                "first": bool(part.column("id")[0].as_py() * 0x9E3779B1 % 2**32 < 2**32 // FIRST_SHARE),
                "shortest": lengths.min(), "longest": lengths.max(),
                "nearest": angles.min(axis=0).tolist(), "farthest": angles.max(axis=0).tolist(),
            }

        def cut(table: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            """The table in windows; a last one that more rows may fill is held back."""
            nonlocal held
            labels = table.column("label").to_numpy()
            edges = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(table)]
            found, held = [], None
            for begin, end in zip(edges, edges[1:]):
                for at in range(begin, end, ROWS_PER_WINDOW):
                    part = table.slice(at, min(ROWS_PER_WINDOW, end - at))
                    if end == len(table) and at + ROWS_PER_WINDOW > end and not last:
                        held = part
                    else:
                        found.append(window(part))
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=_WINDOW_ARROW)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if len(table):
                yield from cut(table if held is None else pa.concat_tables([held, table]), last=False)
        if held is not None:
            yield from cut(held, last=True)

    placed = rows.mapInArrow(place, "id long, label long, x array<long>, reference int, angle double")
    order = ["label", "reference", "angle", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "x").mapInArrow(pack, WINDOW)


_WINDOW_ARROW = pa.schema(
    [("label", pa.int64()), ("ids", pa.list_(pa.int64())), ("data", pa.binary()), ("first", pa.bool_()), ("shortest", pa.float64()),
     ("longest", pa.float64()), ("nearest", pa.list_(pa.float64())), ("farthest", pa.list_(pa.float64()))]
)


def score_bounds(lengths: np.ndarray, angles: np.ndarray, window: dict) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that any row of a window can have with each vector."""
    near, far = np.array(window["nearest"]), np.array(window["farthest"])
    apart = np.maximum(np.maximum(near - angles, angles - far), 0).max(axis=1, initial=0)
    around = np.minimum(angles + far, 2 * np.pi - angles - near).min(axis=1, initial=np.pi)
    high, low = np.cos(np.maximum(apart - SLACK, 0)), np.cos(np.minimum(around + SLACK, np.pi))
    short, long_ = window["shortest"] * (1 - SLACK), window["longest"] * (1 + SLACK)
    room = 1 + SLACK * lengths * long_
    return np.minimum(low * short, low * long_) * lengths - room, np.maximum(high * short, high * long_) * lengths + room


def scores(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, in the smallest type whose every partial sum is exact."""
    bound = np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0) * (rows.astype(float) ** 2).sum(axis=1).max(initial=0))
    kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
    return vectors.astype(kind) @ rows.astype(kind).T


class Finds:
    """The best k finds of every search so far."""

    def __init__(self, searches: Searches, k: int, same_label: bool, references: np.ndarray):
        self.searches, self.k, self.same_label = searches, k, same_label
        self.lengths, self.angles = _angles(searches.vectors, references)
        self.floor = searches.floor.copy()
        self.best = (np.zeros(0, np.int64),) * 3
        self.found, self.gathered = [], 0

    def meet(self, window: dict) -> int:
        """Compare a window with the searches that it can serve; returns how many those were."""
        s = self.searches
        low, high = score_bounds(self.lengths, self.angles, window)
        open_ = (s.labels[s.owner] == window["label"]) == self.same_label
        open_ &= (high[s.owner] >= np.maximum(s.low, self.floor)) & (low[s.owner] <= s.high)
        chosen = np.flatnonzero(open_)
        if len(chosen):
            ids = np.array(window["ids"])
            rows = np.frombuffer(window["data"], "<i8").reshape(len(ids), -1)
            for at in range(0, len(chosen), SEARCHES_AT_ONCE):
                self._compare(chosen[at : at + SEARCHES_AT_ONCE], ids, rows)
        return len(chosen)

    def _compare(self, chosen: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        s = self.searches
        owners, index = np.unique(s.owner[chosen], return_inverse=True)
        found = scores(s.vectors[owners], rows)[index]
        fits = (found >= np.maximum(s.low, self.floor)[chosen, None]) & (found <= s.high[chosen, None])
        fits &= s.ids[s.owner[chosen], None] != ids
        search, row = np.nonzero(fits)
        self.found.append((chosen[search], found[search, row].astype(np.int64), ids[row]))
        self.gathered += len(search)
        if self.gathered > GATHERED + len(self.best[0]):
            self.trim()

    def trim(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best finds alone, raise the floors to them, and return them: search, score, id."""
        search, score, ids = (np.concatenate(parts) for parts in zip(self.best, *self.found, strict=True))
        order = np.lexsort((ids, -score, search))
        place = np.arange(len(order)) - np.searchsorted(search[order], search[order])
        last = order[place == self.k - 1]
        self.floor[search[last]] = np.maximum(self.floor[search[last]], score[last])
        kept = order[place < self.k]
        self.best, self.found, self.gathered = (search[kept], score[kept], ids[kept]), [], 0
        return self.best


def _find(stored: DataFrame, searches: Searches, k: int, same_label: bool, references: np.ndarray) -> DataFrame:
    """The best k finds of every search in some windows: search, score, id, place (from 1)."""
    sent = stored.sparkSession.sparkContext.broadcast((searches, references))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finds = Finds(sent.value[0], k, same_label, sent.value[1])
        for batch in batches:
            for window in batch.to_pylist():
                finds.meet(window)
        yield pa.RecordBatch.from_pydict(dict(zip(("search", "score", "id"), finds.trim(), strict=True)))

    return stored.mapInArrow(look, "search long, score long, id long")


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _search(stored: DataFrame, searches: Searches, k: int, same_label: bool, references: np.ndarray) -> DataFrame:
    """The best k finds of every search: a small share of the windows first, then the rest with its results as floors."""
    early = staged(_first(_find(stored.where("first"), searches, k, same_label, references), k), "first-finds")
    floors = early.where(F.col("place") == k).select("search", "score").toPandas()
    searches.floor[floors["search"]] = floors["score"]
    rest = _find(stored.where("NOT first"), searches, k, same_label, references)
    return _first(rest.unionByName(early.drop("place")), k)


def _blocks(anchors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of all anchors, a block at a time."""
    ids, labels, vectors = [], [], []
    for row in anchors.toLocalIterator():
        ids.append(row["id"])
        labels.append(row["label"])
        vectors.append(np.array(row["x"], dtype=np.int64))
        if len(ids) == ANCHORS_PER_BLOCK:
            yield np.array(ids), np.array(labels), np.stack(vectors)
            ids, labels, vectors = [], [], []
    if ids:
        yield np.array(ids), np.array(labels), np.stack(vectors)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives.

    rows: (id, label, x), with x an array of longs.  An anchor's positives are
    its best ``positives`` rows of the same label.  Negatives are the best
    ``negatives`` rows of other labels that score between the two ``shares``, in
    percent, of the positive's score.  Higher scores are better, then smaller ids.

    Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.  Rows with a null take no part, nor do vectors longer than
    ``LONGEST``.  A row is never a positive or negative of its own id.  Repeated
    rows count one by one, as finds and as anchors.
    """
    spark = rows.sparkSession
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    usable = staged(rows.dropna().where(length < LONGEST), "usable-vectors")
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("x").toPandas()["x"]
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not len(sample):
        return spark.createDataFrame([], out)
    references = choose_references(np.stack(list(sample)))
    stored = staged(windows(usable, references), "vector-windows")
    path = session.fresh_work_dir(spark, "hard-negatives")
    spark.createDataFrame([], out).write.parquet(path)
    for ids, labels, vectors in _blocks(staged(usable.where(is_anchor), "anchors")):
        n = len(ids)
        any_score = np.full(n, NO_LIMIT)
        searches = Searches(ids, labels, vectors, np.arange(n), -any_score, any_score, -any_score)
        best = _search(stored, searches, positives, True, references).orderBy("search", "place").toPandas()
        owner, score = best["search"].to_numpy(), best["score"].to_numpy()
        low, high = -(-shares[0] * score // 100), shares[1] * score // 100
        searches = Searches(ids, labels, vectors, owner, low, high, np.full(len(owner), -NO_LIMIT))
        named = spark.createDataFrame(
            pa.table({"search": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": best["id"].to_numpy(), "positive_score": score})
        )
        found = _search(stored, searches, negatives, False, references).join(named, "search")
        found.select(
            "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(out).parquet(path)
