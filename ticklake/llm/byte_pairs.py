"""Byte-level BPE as column functions: texts to token ids and back.

A vocabulary is a rank file: one token a line, its bytes in base64 and its
rank, which is also its id.  A text is split by a pattern, and every piece is
encoded on its own, in one of two ways:

* A piece that is a token itself is found by a minimal perfect hash, which gives
  each token of the vocabulary a slot of its own without storing any keys twice.
* Any other piece starts as single bytes in a linked list.  A heap gives the
  adjacent pair of lowest rank, the leftmost of equal ones, until none is left.
  This takes n log n steps, so that pieces of any length can be encoded.
"""

from __future__ import annotations

import base64
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the public rank files split texts: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Merged pieces that a Python process remembers, of at most so many bytes each.
REMEMBERED, REMEMBERED_BYTES = 1 << 19, 64

#: Characters or bytes that are worked on at a time.  Every piece of a text takes some ten times its own size.
AT_A_TIME = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Gives each of n byte strings a number of its own below n.

    Keys are thrown into a bit array twice as long as they are many.  Those that
    fall alone keep their place; the others go on to the next, shorter array.
    The number of a key is the count of places taken before its own.
    """

    def __init__(self, keys: list[bytes]):
        hashes = self._hashes(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("two keys are equal or have one hash")
        self.levels: list[np.ndarray] = []
        left = hashes
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1, -1) + np.where(alone, len(hashes) - len(left), 0))
            left = left[~alone[places]]
        self.keys = np.empty(len(keys), dtype=object)
        self.order = self._numbers(hashes)
        self.keys[self.order] = keys

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level * 0x5851F42D4C957F2D % (1 << 64))) * _ODD
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1)
        open_ = np.arange(len(hashes))
        for level, numbers in enumerate(self.levels):
            found[open_] = numbers[self._places(hashes[open_], level, len(numbers))]
            open_ = open_[found[open_] < 0]
        return found

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key; -1 for strings that are no key."""
        numbers = self._numbers(self._hashes(keys))
        if len(self.keys):
            same = np.fromiter((a == b for a, b in zip(self.keys[numbers], keys, strict=True)), dtype=bool, count=len(keys))
            numbers[~same] = -1
        return numbers


class BytePairs:
    """Encodes and decodes with one vocabulary: token bytes and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self.split = regex.compile(pattern).findall
        self.whole = PerfectHash(list(ranks))
        self.whole_ids = np.empty(len(ranks), dtype=np.uint32)
        self.whole_ids[self.whole.order] = list(ranks.values())
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.remembered = lru_cache(maxsize=REMEMBERED)(self.merge)

    def merge(self, piece: bytes) -> bytes:
        """Ids of a piece, by merging adjacent pairs in the order of their ranks."""
        n, rank_of, longest = len(piece), self.ranks.get, self.longest
        # A part is known by its first byte; end[i] is where part i ends, and 0 once it has joined its left neighbour.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, left, stop = heappop(heap)
            right = end[left]
            if not right or right == n or end[right] != stop:
                continue
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                after = end[stop]
                if after - left <= longest and (rank := rank_of(piece[left:after])) is not None:
                    heappush(heap, (rank, left, after))
            if left:
                first = before[left]
                if stop - first <= longest and (rank := rank_of(piece[first:stop])) is not None:
                    heappush(heap, (rank, first, stop))
        ids, at = array("I"), 0
        while at < n:
            ids.append(rank_of(piece[at : end[at]]))
            at = end[at]
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        if not texts:
            return []
        pieces = [self.split(text) for text in texts]
        flat = pa.array(chain.from_iterable(pieces), pa.large_string()).dictionary_encode()
        distinct = flat.dictionary.cast(pa.large_binary()).to_pylist()
        slots, whole = self.whole.find(distinct), self.whole_ids.tobytes()
        parts = [
            whole[4 * s : 4 * s + 4] if s >= 0 else self.remembered(p) if len(p) <= REMEMBERED_BYTES else self.merge(p)
            for s, p in zip(slots.tolist(), distinct, strict=True)
        ]
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        known, starts = np.frombuffer(b"".join(parts), np.uint32), np.cumsum(sizes) - sizes
        index = flat.indices.to_numpy()
        counts = sizes[index]
        ends = np.cumsum(counts)
        ids = known[np.repeat(starts[index] - ends + counts, counts) + np.arange(counts.sum())]
        cuts = np.concatenate(([0], ends))[np.cumsum([len(p) for p in pieces])]
        return np.split(ids, cuts[:-1])

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        flat = np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int64)
        sizes = np.concatenate(([0], np.cumsum(self.sizes[flat])))
        data = self.tokens.take(pa.array(flat)).buffers()[2]
        data = memoryview(data) if data else b""
        cuts = sizes[np.cumsum([0, *map(len, ids)])].tolist()
        return [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def in_slices(values: list, size: int = AT_A_TIME) -> Iterator[list]:
    """Consecutive values in lists that end once they hold ``size`` characters or bytes."""
    held, length = [], 0
    for value in values:
        held.append(value)
        length += len(value)
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


@lru_cache(maxsize=1)
def _shared(run: str, load) -> BytePairs:
    """The vocabulary of one run in this Python process, for all its tasks."""
    return BytePairs(*load())


class Codec:
    """``encode`` and ``decode`` as functions of columns, for one vocabulary.

    The vocabulary is sent to the executors once; its size is that of the rank
    file.  Ids are held as little-endian unsigned 32-bit integers in one binary
    value.  A null text has no ids, like an empty one; null ids give no bytes.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = PATTERN):
        vocabulary, run = spark.sparkContext.broadcast((read_ranks(ranks_path), pattern)), uuid.uuid4().hex

        def load() -> tuple[dict[bytes, int], str]:
            return vocabulary.value

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = _shared(run, load)
            for texts in batches:
                slices = in_slices([t or "" for t in texts.to_pylist()])
                yield pa.array([i.astype("<u4").tobytes() for part in slices for i in pairs.encode(part)], pa.binary())

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = _shared(run, load)
            for ids in batches:
                slices = in_slices([i or b"" for i in ids.to_pylist()])
                yield pa.array([t for part in slices for t in pairs.decode([np.frombuffer(i, "<u4") for i in part])], pa.binary())

        self._encode = F.arrow_udf(encode, "binary")
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: Column | str) -> Column:
        """Ids of a text."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """UTF-8 bytes of the text that ids stand for."""
        return self._decode(ids)
