"""Find benchmark passages in documents, small edits included.

Benchmark items are cut into probes of bounded length.  By the q-gram lemma, a
region of a document that matches a probe of m bytes with at most e edits
shares at least ``m + 1 - q - q * e`` q-grams with it, and their diagonals
(position in the text minus position in the probe) lie within e of each other.
So shared q-grams are counted in overlapping bands of diagonals, and only bands
that reach the bound are aligned.

The benchmark is a query set: it is taken in blocks of bounded size, and each
block meets every document once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.staging import staged

#: Length of a q-gram: eight bytes fill one machine word.
Q = 8
#: Length of the probes that items are cut into, in bytes.  Each begins half a
#: probe after the one before, so a quote of one and a half probes holds a whole one.
PROBE = 128
#: Shorter items match only unedited.  They may be common phrases, which is no
#: reason to drop a document.
MIN_ITEM = 50
#: Edits allowed for each byte of a probe.
EDIT_RATE = 0.08
#: Bytes of benchmark text that are searched at a time.
BYTES_PER_BLOCK = 4 << 20
#: Bits of the table that rules out most q-grams with one look.
TABLE_BITS = 22

_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> bytes:
    """Lower case, white space of any length as one space."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").split())


def _grams(data: bytes) -> np.ndarray:
    """The q-gram at every position, as a number."""
    return np.ndarray((max(0, len(data) - Q + 1),), dtype="<u8", buffer=data, strides=(1,)) if len(data) >= Q else np.zeros(0, np.uint64)


class Probes:
    """The probes of one block of benchmark items, indexed by q-gram."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item, self.text = [], []
        for item, text in items:
            text = normalized(text)
            if len(text) >= Q:
                last = max(0, len(text) - PROBE)
                for start in sorted({*range(0, last, PROBE // 2), last}):
                    self.item.append(item)
                    self.text.append(text[start : start + PROBE])
        self.length = np.array([len(t) for t in self.text], dtype=np.int64)
        self.edits = np.where(self.length < MIN_ITEM, 0, self.length * EDIT_RATE).astype(np.int64)
        self.least = self.length + 1 - Q - Q * self.edits
        codes = [_grams(t) for t in self.text]
        all_codes = np.concatenate([*codes, np.zeros(0, np.uint64)])
        probe = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([*[np.arange(len(c)) for c in codes], np.zeros(0, np.int64)])
        order = np.argsort(all_codes, kind="stable")
        self.probe, self.place = probe[order], place[order]
        self.codes, self.first = np.unique(all_codes[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(all_codes)))
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * _SCRAMBLE) >> np.uint64(64 - TABLE_BITS)

    def bands(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(probe, first diagonal) of the bands of ``data`` that may hold a match."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.codes):
            return none
        grams = _grams(data)
        at = np.flatnonzero(self.table[self._slot(grams)])
        known = np.minimum(np.searchsorted(self.codes, grams[at]), len(self.codes) - 1)
        right = self.codes[known] == grams[at]
        at, known = at[right], known[right]
        # A match has many known q-grams within its length, whatever probe they belong to.
        least, reach = int(self.least.min()), PROBE + int(self.edits.max())
        if len(at) < least:
            return none
        dense = np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] <= reach)
        edges = np.zeros(len(at) + 1, dtype=np.int64)
        np.add.at(edges, dense, 1)
        np.add.at(edges, dense + least, -1)
        inside = np.cumsum(edges[:-1]) > 0
        at, known = at[inside], known[inside]

        times = self.count[known]
        entry = np.repeat(self.first[known] - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        probe, diagonal = self.probe[entry], np.repeat(at, times) - self.place[entry] + PROBE
        step = self.edits[probe] + 1
        band = diagonal // step
        keys = np.concatenate([probe * (len(data) + 2 * PROBE) + band, probe * (len(data) + 2 * PROBE) + band - 1])
        keys, shared = np.unique(keys, return_counts=True)
        probe, band = np.divmod(keys, len(data) + 2 * PROBE)
        enough = shared >= self.least[probe]
        probe, band = probe[enough], band[enough]
        return probe, band * (self.edits[probe] + 1) - PROBE

    def align(self, data: bytes, probe: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits of each probe within its band, and where that match ends."""
        width = 2 * (int(self.edits.max()) + 1)
        text = np.frombuffer(data, dtype=np.uint8)
        columns = np.arange(width)
        inside = columns < 2 * (self.edits[probe, None] + 1)
        far = PROBE * 2
        cost = np.where(inside, 0, far)
        rows = np.zeros((len(self.text), PROBE), dtype=np.uint8)
        for k, t in enumerate(self.text):
            rows[k, : len(t)] = np.frombuffer(t, dtype=np.uint8)
        best = cost.copy()
        for j in range(int(self.length[probe].max())):
            at = diagonal[:, None] + columns + j
            differs = (text[np.clip(at, 0, len(text) - 1)] != rows[probe, j, None]) | (at < 0) | (at >= len(text))
            skipped = np.concatenate([cost[:, 1:], np.full((len(cost), 1), far)], axis=1) + 1
            cost = np.where(inside, np.minimum(cost + differs, skipped), far)
            cost = np.minimum.accumulate(cost - columns, axis=1) + columns
            best = np.where(self.length[probe, None] == j + 1, cost, best)
        end = best.argmin(axis=1)
        return best[np.arange(len(best)), end], diagonal + end + self.length[probe]

    def matches(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For every text, (item, start, end, edits) of the probes found, in bytes of the normalized text."""
        parts = [normalized(t) for t in texts]
        starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        data = b"\0".join([*parts, b""])
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        probe, diagonal = self.bands(data)
        if len(probe):
            edits, end = self.align(data, probe, diagonal)
            for k in np.flatnonzero(edits <= self.edits[probe]):
                length = int(self.length[probe[k]])
                doc = int(np.searchsorted(starts, end[k] - length // 2, side="right")) - 1
                last = int(end[k] - starts[doc])
                found[doc].append((self.item[probe[k]], max(0, last - length), last, int(edits[k])))
        return found


def _search(index: Broadcast):
    """Searches texts for the probes of one block."""
    names = ("item_id", "start", "end", "edits")

    @F.pandas_udf("array<struct<item_id:long,start:long,end:long,edits:long>>")
    def search(texts: pd.Series) -> pd.Series:
        found = index.value.matches(list(texts))
        return pd.Series([[dict(zip(names, m, strict=True)) for m in own] for own in found], dtype=object)

    return search


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits): benchmark passages found in documents.

    benchmark: (item_id, text).  Positions count bytes of the text in lower
    case with single spaces.  Each passage is told with its fewest edits.
    Items under ``MIN_ITEM`` bytes match only unedited; those under ``Q`` bytes,
    null and empty texts match nothing; equal items are all told.  Rows without
    an id, or with repeated ones, are searched like any others.
    """
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_BLOCK))
    found = []
    for block in range(blocks):
        own = [(r["item_id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        # Short items need few shared q-grams, so they are searched apart, not to slow the others down.
        short = [len(normalized(text)) < MIN_ITEM for _, text in own]
        parts = [[item for item, s in zip(own, short, strict=True) if s == kind] for kind in (False, True)]
        indexes = [docs.sparkSession.sparkContext.broadcast(Probes(part)) for part in parts if part or part is parts[0]]
        hits = docs.select("doc_id", F.concat(*[_search(index)("text") for index in indexes]).alias("found")).select("doc_id", F.inline("found"))
        if blocks > 1:
            hits = staged(hits, "leaks")
            for index in indexes:
                index.unpersist()
        found.append(hits)
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id", "item_id", "start")
        .agg(F.min_by("end", "edits").alias("end"), F.min("edits").alias("edits"))
        .select("doc_id", "item_id", "start", "end", "edits")
    )


def remove_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the documents that hold a benchmark passage.

    Rows are judged by their own text, also where they share an id or have none.
    Items under ``MIN_ITEM`` bytes don't count.
    """
    benchmark = benchmark.where(F.octet_length("text") >= MIN_ITEM)
    row = F.xxhash64("doc_id", "text")
    held = leaks(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("held")).distinct()
    return docs.alias("docs").join(held.alias("leaked"), F.xxhash64("docs.doc_id", "docs.text") == F.col("leaked.held"), "left_anti")
