"""Remove passages that an earlier document already has.

Every position of a text starts a suffix.  Suffixes that agree in their first
``width`` words hang below one internal node of the suffix tree of all texts,
and such nodes are the repeats of that length or more.  The tree is cut into
groups by prefix: suffixes are labelled with a 64-bit code of their first
``width`` words, and the leading part of the code picks the group.  There are
as many groups as it takes for each to fit in memory.  In a group, sorting the
codes puts the suffixes of a node side by side.

Only codes travel, not the words of the suffixes.  A batch of texts resolves
its own repeats first and sends one suffix for each node, so a passage that a
third of all documents share costs each group one entry a batch.

Two different windows get the same code with a probability of 2 ** -64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.hashing import window_codes, word_hashes
from ticklake.llm.staging import staged

#: Bytes of text whose suffixes one group holds on average.
BYTES_PER_GROUP = 8 << 20
#: Bytes of text that are labelled at a time.
BYTES_PER_BATCH = 4 << 20

#: Stands for a missing id: later than every document.
NO_ID = np.iinfo(np.int64).max

_SENT = "part int, settled boolean, codes binary, docs binary"
_FOUND = "doc long, code long"


def _pack(values: np.ndarray) -> bytes:
    """8-byte values with their first bytes together, then their second ones: sorted values compress well so."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).reshape(-1).view(np.uint64)


def _first_owner(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For codes in order, the smallest document of each run of equal codes, at every entry."""
    if not len(codes):
        return docs
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return np.repeat(np.minimum.reduceat(docs, first), np.diff(np.append(first, len(codes))))


def _label(width: int, groups: int):
    """Turns texts into labelled suffixes: sorted codes with their documents, one row for each group."""

    def rows(texts: list[bytes], ids: list[int]) -> Iterator[tuple]:
        words, counts = word_hashes(texts)
        codes = window_codes(words, width)
        docs = np.repeat(np.array(ids, dtype=np.int64), counts)
        left = np.concatenate([np.arange(n, 0, -1) for n in counts]) if len(words) else np.zeros(0, dtype=int)
        whole = left[: len(codes)] >= width
        codes, docs = codes[whole], docs[: len(codes)][whole]
        order = np.argsort(codes, kind="stable")
        codes, docs = codes[order], docs[order]
        settled = docs > _first_owner(codes, docs)
        again = np.concatenate(([False], (codes[1:] == codes[:-1]) & (docs[1:] == docs[:-1])))
        if settled.any():
            yield int(codes[0] % np.uint64(groups)), True, _pack(codes[settled & ~again]), _pack(docs[settled & ~again])
        codes, docs = codes[~settled & ~again], docs[~settled & ~again]
        part = ((codes >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        for own in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(part)) + 1):
            if len(own):
                yield int(part[own[0]]), False, _pack(codes[own]), _pack(docs[own])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("codes", pa.binary()), ("docs", pa.binary())])
        texts, ids, held = [], [], 0

        def sent() -> pa.RecordBatch:
            columns = list(zip(*rows(texts, ids), strict=True)) or [[], [], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                texts.append((text.as_py() or "").encode("utf-8", "replace"))
                ids.append(NO_ID if doc is None else doc)
                held += len(texts[-1])
                if held >= BYTES_PER_BATCH:
                    yield sent()
                    texts, ids, held = [], [], 0
        if texts:
            yield sent()

    return label


def _repeats(table: pa.Table) -> pa.Table:
    """One group: every code that starts in an earlier document too, with the documents it is repeated in."""
    codes, docs = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    open_codes, open_docs = codes[:], docs[:]
    for settled, c, d in zip(*(table.column(n).to_pylist() for n in ("settled", "codes", "docs")), strict=True):
        (codes if settled else open_codes).append(_unpack(c))
        (docs if settled else open_docs).append(_unpack(d).view(np.int64))
    c, d = np.concatenate(open_codes), np.concatenate(open_docs)
    order = np.argsort(c, kind="stable")
    c, d = c[order], d[order]
    later = d > _first_owner(c, d)
    c, d = np.concatenate([*codes, c[later]]), np.concatenate([*docs, d[later]])
    return pa.table({"doc": d, "code": c.view(np.int64)})


def _search(docs: DataFrame, width: int) -> DataFrame:
    """(doc, code): the windows of every id that start in a document with a smaller id too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // BYTES_PER_GROUP))
    return (
        docs.select("doc_id", "text")
        .mapInArrow(_label(width, groups), _SENT)
        .groupBy("part")
        .applyInArrow(_repeats, _FOUND)
    )


def _windows(width: int):
    """The different windows of a text."""

    @F.pandas_udf("array<long>")
    def windows(texts: pd.Series) -> pd.Series:
        words = (word_hashes([(t or "").encode("utf-8", "replace")])[0] for t in texts)
        return pd.Series([np.unique(window_codes(w, width)).view(np.int64) for w in words], dtype=object)

    return windows


def repeated_windows(docs: DataFrame, width: int) -> tuple[Column, DataFrame]:
    """A key of the rows of docs, and (key, codes): their windows that start in a document with a smaller id too.

    The key is the id if no two rows share one or lack one.  Else it is a hash
    of id and text, and rows that share an id look up their own windows, so
    ``codes`` never holds more than the windows of one text.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    shared = staged(docs.groupBy(number.alias("doc")).count().where("count > 1").select("doc"), "shared-ids")
    codes = F.collect_list("code").alias("codes")
    if shared.isEmpty():
        return number, _search(docs, width).groupBy(F.col("doc").alias("key")).agg(codes)

    found = staged(_search(docs, width), "repeated-windows")
    row = F.xxhash64("doc_id", "text")
    rows = docs.select(number.alias("doc"), row.alias("key"), "text")
    alone = found.join(shared, "doc", "left_anti").groupBy("doc").agg(codes).join(rows.select("doc", "key"), "doc")
    texts = rows.join(shared, "doc", "left_semi").groupBy("doc", "key").agg(F.first("text").alias("text"))
    own = texts.select("doc", "key", F.explode(_windows(width)("text")).alias("code"))
    several = own.join(found.join(shared, "doc", "left_semi").distinct(), ["doc", "code"]).groupBy("key").agg(codes)
    return row, alone.select("key", "codes").union(several)


def _cut(width: int):
    """Removes the words of flagged windows; also counts words before and removed."""

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, flagged: pd.Series) -> pd.DataFrame:
        out = []
        for text, codes in zip(texts, flagged, strict=True):
            words = (text or "").encode("utf-8", "replace").split()
            kept = words
            if codes is not None and len(codes):
                own = window_codes(word_hashes([(text or "").encode("utf-8", "replace")])[0], width)
                starts = np.flatnonzero(np.isin(own.view(np.int64), codes))
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + width, -1)
                kept = [w for w, n in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not n]
            out.append((b" ".join(kept).decode("utf-8"), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return cut


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Cut every word that lies in a run of ``width`` words found in an earlier document too.

    Earlier means a smaller doc_id; all texts are judged as they came in.
    Adds ``n_words`` and ``n_removed``; ``text`` holds the words that stay,
    joined by one space.  Repeats within one document stay.  Null texts count
    as empty ones.  Rows without an id come after all others; rows that share
    an id never remove each other's words.
    """
    key, found = repeated_windows(docs, width)
    found = found.select(F.col("key").alias("_key"), F.col("codes").alias("_codes"))
    result = _cut(width)("text", "_codes")
    return (
        docs.drop("n_words", "n_removed")
        .join(found, key == F.col("_key"), "left")
        .withColumn("_cut", result)
        .withColumns({"text": F.col("_cut.text"), "n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed")})
        .drop("_key", "_codes", "_cut")
    )
