"""Embedding operators against plain versions, on vectors that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm import eigen, jobs, negatives, staging, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


@pytest.fixture(scope="module")
def rows(spark):
    """Clustered vectors with copies, ties, a zero vector, and rows that take no part."""
    staging.prepare(spark)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 8)) * [3, 2, 1, 1, 0.5, 0.5, 0.2, 0.1]
    out = [(i, (centres[i % 6] + 0.3 * rng.standard_normal(8)).tolist(), i % 6 // 2, "own") for i in range(900)]
    out += [(1000 + i, out[7][1], i % 3, "own") for i in range(300)] + [(1400, [0.0] * 8, 1, None), (1500, [0.0] * 8, 2, None)]
    odd = [None, [], [None] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0] * 3]
    return out, [(2000 + i, v, 1, "own") for i, v in enumerate(odd)]


def whole(embedding):
    return np.floor(256 * np.array(embedding, dtype=np.float32).astype(float)).astype(np.int64)


def stored(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_usable_vectors(spark, rows):
    good, odd = rows
    df = spark.createDataFrame(good[:3] + odd, SCHEMA)
    kept = df.where(vectors.finite(F.col("embedding")))
    assert {r["vec_id"] for r in kept.collect()} == {0, 1, 2, 2001, 2005} and vectors.usual_length(kept, "embedding") == 8
    assert vectors.usual_length(df.limit(0), "embedding") == 0
    got = df.where("vec_id = 1").select(vectors.integers(F.col("embedding"))).first()[0]
    assert got == whole(good[1][1]).tolist()


def hardest(rows, is_anchor, k=5, n=10):
    """The same search, pair by pair."""
    out = []
    for anchor, x, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(x @ y), i, other == label) for i, y, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:k]:
            fitting = [s for s in scored if not s[2] and -30 * score <= -100 * s[0] <= -90 * score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting[:n], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [negatives.ANCHORS_PER_BLOCK, 4])
def test_hard_negatives_match_a_full_search(spark, rows, monkeypatch, tmp_path, block):
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", block)
    monkeypatch.setattr(negatives, "GATHERED", 100)
    good, odd = rows
    got = jobs.mine_hard_negatives(spark, stored(spark, tmp_path, good + odd + [(None, good[0][1], 1, None), (3000, good[0][1], None, None)]))
    plain = [(i, whole(v), (label + 1) % 10 if i % 7 == 0 else label) for i, v, label, _ in good]
    assert sorted(map(tuple, got.collect())) == hardest(plain, lambda i: i % 100 == 0)


def test_hard_negatives_of_few_rows(spark, rows, tmp_path):
    assert jobs.mine_hard_negatives(spark, stored(spark, tmp_path / "none", [])).count() == 0
    zeros = [(0, [0.0] * 8, 1, None), (1, [0.0] * 8, 1, None), (2, [0.0] * 8, 3, None)]
    got = jobs.mine_hard_negatives(spark, stored(spark, tmp_path / "zeros", zeros)).collect()
    assert [tuple(r) for r in got] == []
    zeros[0] = (100, *zeros[0][1:])
    assert [tuple(r) for r in jobs.mine_hard_negatives(spark, stored(spark, tmp_path / "more", zeros)).collect()] == [(100, 1, 1, 2, 0, 0)]


def test_bounds_hold_and_skip_windows(rows):
    good = [(i, whole(v), label) for i, v, label, _ in rows[0]]
    x = np.stack([v for _, v, _ in good])
    references = negatives.choose_references(x)
    lengths, angles = negatives._angles(x, references)
    skipped = 0
    for cluster in range(6):
        own = x[cluster:900:6]
        near, far = (f(negatives._angles(own, references)[1], axis=0) for f in (np.min, np.max))
        sizes = np.sqrt((own**2).sum(axis=1))
        window = {"nearest": near, "farthest": far, "shortest": sizes.min(), "longest": sizes.max()}
        low, high = negatives.score_bounds(lengths, angles, window)
        found = x @ own.T
        assert (low <= found.min(axis=1)).all() and (found.max(axis=1) <= high).all()
        skipped += (high < 0.9 * found.max()).sum()
    assert skipped > len(x)


def test_scores_are_exact_in_every_type():
    for size in (100, 100_000, 1 << 27):
        x = np.array([[size, -size + 1, 3], [1, size - 7, size]])
        assert negatives.scores(x, x).tolist() == [[sum(a * b for a, b in zip(p, q)) for q in x.tolist()] for p in x.tolist()]


def test_largest_eigenvalues():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((300, 40))
    cases = [(a.T @ a, 5), (np.diag([5.0, 5, 5, 1, 0]), 2), (np.diag([3.0, 0, 0]), 4), (np.zeros((3, 3)), 2), (np.ones((1, 1)), 4), (np.zeros((0, 0)), 4)]
    for matrix, wanted in cases:
        values, directions = eigen.largest(matrix, wanted)
        all_values = np.linalg.eigvalsh(matrix)[::-1] if len(matrix) else np.zeros(0)
        assert len(values) == min(wanted, (all_values > 1e-9).sum())
        assert np.allclose(values, all_values[: len(values)], rtol=1e-12)
        assert np.allclose(matrix @ directions, directions * values, atol=1e-10)
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
        for cut in (-1.0, 0.5, 4.0, 1e9):
            assert eigen.count_above(matrix, cut) == (all_values > cut).sum()


def test_whitened_vectors(spark, rows, tmp_path):
    good, odd = rows
    got = jobs.whiten_embeddings(spark, stored(spark, tmp_path, good + odd + [(None, good[0][1], None, None)])).collect()
    x = np.stack([whole(v) for _, v, _, _ in good])
    fit = np.unique(x, axis=0)
    n, sums, covariance = len(fit), fit.sum(axis=0), np.cov(fit.T, bias=True)
    values, directions = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    white = (x - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    place = {i: k for k, (i, *_) in enumerate(good)} | {None: 0}
    assert len(got) == 4 * (len(good) + 1)
    signs = {r["component"]: np.sign(r["whitened"] * white[0, r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        k, c = place[r["vec_id"]], r["component"] - 1
        assert r["n"] == n and r["deviation"] == ((n * x[k] - sums) ** 2).sum() and r["identity_error"] < 1e-9
        assert r["whitened"] == pytest.approx(signs[c + 1] * white[k, c], abs=1e-9)
        assert r["explained"] == pytest.approx(values[c] / values.sum())


def test_whitening_without_variance(spark, tmp_path):
    assert jobs.whiten_embeddings(spark, stored(spark, tmp_path / "none", [])).count() == 0
    same = [(i, [1.0, 2.0], 0, None) for i in range(3)]
    assert jobs.whiten_embeddings(spark, stored(spark, tmp_path / "same", same)).count() == 0


def test_sums_and_deviations_beyond_a_long(spark):
    big = 1 << 61
    df = spark.createDataFrame([([big + i, -big],) for i in range(40)], "x array<long>")
    assert whitening._sums(df, 2) == (40, [40 * big + 780, -40 * big])
    assert whitening._deviation(np.array([[big, 0], [3, 4]]), 1, [0, 0]) == [None, 25]
