"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from ticklake.llm import byte_pairs, staging


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    odd = ["", " ", " \n\t x", "x" * 20_000, "a  b\r\n c\0d 漢字 😀 it's", "   a", "don't'll", "1234567 89"]
    return odd + ["".join(rng.choices(" \n\t abcdeéß漢字12.,!'st  😀xyz", k=rng.randint(1, 300))) for _ in range(500)]


def test_ids_equal_the_librarys(path, texts):
    ranks = byte_pairs.read_ranks(path)
    pairs = byte_pairs.BytePairs(ranks)
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for _ in range(2):
        ids = pairs.encode(texts)
        assert [i.tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
    assert pairs.decode(ids) == [t.encode() for t in texts]
    assert pairs.encode([]) == pairs.decode([]) == []


def test_columns(spark, path, texts):
    staging.prepare(spark)
    rows = [(i, t, "own") for i, t in enumerate([*texts, texts[4], None])]
    codec = byte_pairs.Codec(spark, path)
    got = spark.createDataFrame(rows, "i int, text string, pythonUDF0 string").withColumn("ids", codec.encode("text"))
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    for r in got.withColumn("bytes", codec.decode("ids")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(r["text"] or "")
        assert bytes(r["bytes"]) == (r["text"] or "").encode()
    assert got.limit(0).count() == 0


def test_every_key_has_its_own_number():
    for n in (0, 1, 2, 5000):
        keys = [str(i * i).encode() for i in range(n)]
        table = byte_pairs.PerfectHash(keys)
        assert sorted(table.find(keys).tolist()) == list(range(n))
        assert table.find([b"", b"x", b"-1"]).tolist() == [-1] * 3
    with pytest.raises(ValueError):
        byte_pairs.PerfectHash([b"a", b"a"])


def test_slices_bound_what_is_held():
    texts = ["ab", "", "cde", "f" * 9, "", "g"]
    assert list(byte_pairs.in_slices(texts, 4)) == [["ab", "", "cde"], ["f" * 9], ["", "g"]]
    assert list(byte_pairs.in_slices([])) == []
