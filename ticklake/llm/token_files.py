"""Store token ids in compressed blocks, and read them back.

A store is a folder with two Parquet tables, so it lies on any file system
Spark reaches and its parts appear only when their task has ended:

* ``frequencies`` (id, share): one static model for the whole store.
* ``blocks``: documents in ascending doc_id order.  A block holds whole
  documents, about ``IDS_PER_BLOCK`` ids, and decodes on its own.

Ids are coded with a range asymmetric numeral system (rANS).  Each block runs
``LANES`` coders side by side: id i belongs to coder i modulo LANES, so encoding
and decoding work on whole arrays.  The states of the coders are saved every
``STEPS_PER_MARK`` steps, and a reader can start at any of these marks.  A
checksum over the ids guards every block.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm.staging import staged

IDS_PER_BLOCK = 1 << 20
LANES = 4096
#: Characters of text that are tokenized at a time; more repeat more words.
CHARS_PER_BATCH = 8 << 20
STEPS_PER_MARK = 128

#: Shares of all ids add up to 2 ** SCALE.
SCALE = 20
#: States stay between LOW and LOW << 32; they give and take 32 bits at a time.
LOW = np.uint64(1 << 31)

_U = np.uint64

BLOCK = (
    "part int, block int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "words binary, states binary, marks array<long>, checksum long"
)


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2 ** SCALE, with at least 1 for every id that occurs."""
    total = 1 << SCALE
    scaled = np.where(counts > 0, np.maximum(1, counts * (total / max(1, counts.sum()))).astype(np.int64), 0)
    excess = int(scaled.sum()) - total if counts.any() else 0
    for k in np.argsort(-scaled, kind="stable"):
        if excess <= 0:
            break
        cut = min(excess, int(scaled[k]) // 2)
        scaled[k] -= cut
        excess -= cut
    if excess < 0:
        scaled[scaled.argmax()] -= excess
    return scaled


class Coder:
    """Codes arrays of ids with one table of shares."""

    def __init__(self, share: np.ndarray):
        self.share = share.astype(np.uint64)
        self.base = np.concatenate(([0], np.cumsum(share)[:-1])).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(share), dtype=np.uint32), share)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, list[int]]:
        """Words, states at every mark, and the word at which each mark starts reading."""
        steps = -(-len(ids) // LANES)
        padded = np.full(steps * LANES, ids[0] if len(ids) else 0, dtype=np.int64)
        padded[: len(ids)] = ids
        share, base = self.share[padded].reshape(steps, LANES), self.base[padded].reshape(steps, LANES)
        state = np.full(LANES, LOW)
        words, states, written, total = [], [], [], 0
        for step in range(steps - 1, -1, -1):
            f = share[step]
            full = state >= (f << _U(63 - SCALE))
            out = state[full]
            words.append((out & _U(0xFFFFFFFF)).astype("<u4"))
            state[full] = out >> _U(32)
            total += len(out)
            whole = state // f
            state = (whole << _U(SCALE)) + (state - whole * f) + base[step]
            if step % STEPS_PER_MARK == 0:
                states.append(state.copy())
                written.append(total)
        marks = [total - n for n in reversed(written)]
        return b"".join(w.tobytes() for w in reversed(words)), b"".join(s.tobytes() for s in reversed(states)), marks

    def decode(self, n: int, words: bytes, states: bytes, marks: list[int], first: int = 0) -> np.ndarray:
        """Ids from position ``first`` to n; decoding starts at the last mark before it."""
        steps = -(-n // LANES)
        mark = first // (LANES * STEPS_PER_MARK)
        data = np.frombuffer(words, dtype="<u4").astype(np.uint64)
        if n <= first:
            return np.zeros(0, dtype=np.uint32)
        state = np.frombuffer(states, dtype=np.uint64)[mark * LANES : (mark + 1) * LANES].copy()
        at, begin = marks[mark], mark * STEPS_PER_MARK
        out = np.empty((steps - begin, LANES), dtype=np.uint32)
        low = _U((1 << SCALE) - 1)
        for step in range(steps - begin):
            slot = state & low
            own = self.symbol[slot]
            out[step] = own
            state = self.share[own] * (state >> _U(SCALE)) + slot - self.base[own]
            empty = state < LOW
            need = int(np.count_nonzero(empty))
            if need:
                state[empty] = (state[empty] << _U(32)) | data[at : at + need]
                at += need
        return out.reshape(-1)[first - begin * LANES : n - begin * LANES]


#: Separates words while texts are cut; a text that holds it is encoded whole.
_CUT = "\0"


class WordEncoder:
    """Tokenizes texts by their distinct words, and remembers words.

    Meant for byte-level tokenizers.  They never join a word with what stands
    before the single space in front of it, and their tokens are as long as
    the bytes they stand for, so many words can be encoded as one text and
    told apart afterwards.  Where white space touches white space, texts are
    not cut, and a word with white space at its ends is encoded alone, since it
    would touch the space next to it.
    """

    MAX_WORDS, MAX_LENGTH = 1_500_000, 40
    _single = re.compile(r"(?<=\S) (?=\S)")
    _double = re.compile(r"\s\s")

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.length = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, id in vocabulary.items():
            self.length[id] = len(token)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _known(self, words: list[str]) -> list[bytes]:
        """Ids of every word with a space in front."""
        if len(self.words) > self.MAX_WORDS:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        plain = [w for w in new if w == w.strip()]
        if plain:
            ids = self._encode([" " + " ".join(plain)])[0]
            ends = np.cumsum(pc.binary_length(pa.array(plain, pa.large_string())).to_numpy() + 1)
            cuts = 4 * np.concatenate(([0], np.searchsorted(np.cumsum(self.length[ids]), ends) + 1))
            data = ids.tobytes()
            self.words.update(zip(plain, (data[a:b] for a, b in pairwise(cuts.tolist())), strict=True))
        edged = [w for w in new if w != w.strip()]
        self.words.update(zip(edged, (ids.tobytes() for ids in self._encode([" " + w for w in edged])), strict=True))
        found = [self.words[w] for w in words]
        for w in new:
            if len(w) > self.MAX_LENGTH:
                del self.words[w]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        if not texts:
            return []
        marked, firsts = [], []
        for text in texts:
            cut = "" if _CUT in text else self._single.sub(_CUT, text) if self._double.search(text) else text.replace(" ", _CUT)
            marked.append(cut)
            firsts.append(text if _CUT in text else cut.partition(_CUT)[0])
        lists = pc.split_pattern(pa.array(marked, pa.large_string()), _CUT)
        bounds = lists.offsets.to_numpy()
        # The first word of a text has no space in front and is an entry of its own.
        later = np.ones(len(lists.values), dtype=bool)
        later[bounds[:-1]] = False
        words = pc.if_else(pa.array(later), lists.values, pa.scalar(None, pa.large_string())).dictionary_encode()
        entries = self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist()) + [ids.tobytes() for ids in self._encode(firsts)]
        index = words.indices.fill_null(0).to_numpy().astype(np.int64)
        index[bounds[:-1]] = len(words.dictionary) + np.arange(len(texts))
        sizes = np.array([len(e) // 4 for e in entries])
        ids, starts = np.frombuffer(b"".join(entries), dtype="<u4"), np.cumsum(sizes) - sizes
        counts = sizes[index]
        ends = np.cumsum(counts)
        out = ids[np.repeat(starts[index] - ends + counts, counts) + np.arange(ends[-1])]
        return np.split(out, ends[bounds[1:-1] - 1])


@lru_cache(maxsize=1)
def word_encoder(model: str, run: str) -> WordEncoder:
    """The encoder of one run in this Python process: its tasks share the words they know, and other runs start anew."""
    return WordEncoder(model)


_pressed, _unpressed = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress


def _pack(ids: np.ndarray) -> bytes:
    """Compressed ids, with their low bytes together, then the next ones.  The first byte is the number of bytes an id takes."""
    width = 2 if int(ids.max(initial=0)) < 1 << 16 else 4
    planes = ids.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + _pressed(np.ascontiguousarray(planes).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_unpressed(memoryview(data)[1:]), dtype=np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(f"<u{data[0]}").astype("<u4")


def tokenized(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """(doc_id, packed, counts): the ids of every text, with ``end`` appended.

    ``packed`` is null in one more row for each task, which holds in ``counts``
    how often the task used each id.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    last, run = np.array([end], dtype="<u4"), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, texts, held = word_encoder(model.value, run), [], [], 0
        counts = np.zeros(max(len(encoder.length), end + 1), dtype=np.int64)

        def rows(docs: list, packed: list, own: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(packed, pa.binary()), pa.array(own, pa.list_(pa.int64()))], names=["doc_id", "packed", "counts"]
            )

        def packed() -> pa.RecordBatch:
            nonlocal counts
            own = [np.append(i, last) for i in encoder.encode(texts)]
            counts += np.bincount(np.concatenate(own), minlength=len(counts))
            return rows(ids, [_pack(i) for i in own], [None] * len(own))

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= CHARS_PER_BATCH:
                    yield packed()
                    ids, texts, held = [], [], 0
        if ids:
            yield packed()
        yield rows([None], [None], [counts])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, packed binary, counts array<long>")


def _to_blocks(share: np.ndarray):
    """Encodes the documents of a sorted partition in blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, block, start = Coder(share), TaskContext.get().partitionId(), 0, 0
        docs, ids, held = [], [], 0

        def sent() -> pa.RecordBatch:
            everything = np.concatenate(ids)
            words, states, marks = coder.encode(everything)
            row = {
                "part": part, "block": block, "start": start, "n_ids": held, "doc_ids": docs, "lengths": [len(i) for i in ids],
                "words": words, "states": states, "marks": marks, "checksum": zlib.crc32(everything.tobytes()),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc)
                ids.append(_unpack(packed.as_py()))
                held += len(ids[-1])
                if held >= IDS_PER_BLOCK:
                    yield sent()
                    block, start = block + 1, start + held
                    docs, ids, held = [], [], 0
        if docs:
            yield sent()

    return encode


_BLOCK_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("states", pa.binary()), ("marks", pa.list_(pa.int64())), ("checksum", pa.int64())]
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Tokenize every text and store the ids at ``path``, documents in ascending doc_id order.

    docs: (doc_id, text).  Null texts count as empty ones and hold the end
    id alone.  Rows without an id come first; rows that share one lie next to
    each other.  An empty table gives an empty store.
    """
    spark = docs.sparkSession
    rows = staged(tokenized(docs, tokenizer, end), "tokens")
    ids = rows.where("packed IS NOT NULL").drop("counts")
    frequencies = rows.select(F.posexplode("counts").alias("id", "n")).groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(frequencies) or 1, dtype=np.int64)
    counts[frequencies["id"]] = frequencies["n"]
    share = shares(counts)
    spark.createDataFrame(pd.DataFrame({"id": np.arange(len(share)), "share": share})).write.parquet(f"{path}/frequencies")
    (
        ids.repartitionByRange("doc_id", F.xxhash64("packed"))
        .sortWithinPartitions("doc_id", F.xxhash64("packed"))
        .mapInArrow(_to_blocks(share), BLOCK)
        .write.parquet(f"{path}/blocks")
    )


def _from_blocks(share: np.ndarray, before: dict[int, int]):
    """Decodes blocks into one row for each document.  before: number of ids before each part."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(share)
        for batch in batches:
            for row in batch.to_pylist():
                ids = coder.decode(row["n_ids"], row["words"], row["states"], row["marks"]).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"] + before[row["part"]]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return decode


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of a store.

    start: number of ids before the document in the whole store; ids: the
    document's ids as little-endian unsigned 32-bit integers.
    """
    share = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()["share"].to_numpy()
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).toPandas().set_index("part")["n"].sort_index()
    before = (parts.cumsum() - parts).to_dict()
    return blocks.mapInArrow(_from_blocks(share, before), "doc_id long, start long, ids binary")
