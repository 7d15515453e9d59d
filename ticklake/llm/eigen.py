"""The largest eigenvalues of a covariance matrix, by contour integration.

The sum of a matrix's resolvent around a circle projects any vector onto the
eigenvectors whose eigenvalues lie inside.  A few complex solves of the shifted
matrix approximate that sum (FEAST).  The eigenpairs come from the small matrix
of the projected subspace (Rayleigh-Ritz), and the projection is repeated until
they are exact.  Counting signs in a symmetric elimination tells how many
eigenvalues an interval holds, so that none is missed.
"""

from __future__ import annotations

import numpy as np

#: Solves on the half circle; the other half is their mirror image.
NODES = 12
ROUNDS = 40


def count_above(matrix: np.ndarray, cut: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``cut``: the positive pivots of the shifted matrix."""
    scale = max(float(np.abs(matrix).max(initial=0)), abs(cut), np.finfo(float).tiny)
    for nudge in range(8):
        rest = matrix - (cut + nudge * 1e-15 * scale) * np.eye(len(matrix))
        above = 0
        while len(rest):
            at = int(np.argmax(np.abs(np.diag(rest))))
            pivot = rest[at, at]
            if abs(pivot) < 1e-18 * scale:
                break
            above += pivot > 0
            column = np.delete(rest[:, at], at)
            rest = np.delete(np.delete(rest, at, 0), at, 1) - np.outer(column, column / pivot)
        if not len(rest):
            return int(above)
    return int(above)


def interval_of_largest(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval with the ``wanted`` largest eigenvalues of a positive semidefinite matrix, and how many it holds.

    It holds more where equal eigenvalues can't be told apart, and fewer where
    no more differ from zero.
    """
    total = float(np.trace(matrix))
    low, high = total * len(matrix) * np.finfo(float).eps, total * (1 + 1e-9)
    held = count_above(matrix, low)
    top = high
    while held and high - low > 1e-13 * total and held > wanted:
        middle = (low + high) / 2
        count = count_above(matrix, middle)
        if count >= wanted:
            low, held = middle, count
        else:
            high = middle
    bottom = low
    while top - bottom > 1e-3 * (top - low) and top - bottom > 1e-13 * total:
        middle = (bottom + top) / 2
        if count_above(matrix, middle):
            bottom = middle
        else:
            top = middle
    return low, top + 1e-3 * (top - low), held


def project(matrix: np.ndarray, basis: np.ndarray, low: float, high: float) -> np.ndarray:
    """``basis`` projected onto the eigenvectors with eigenvalues between ``low`` and ``high``."""
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    centre, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(basis)
    for node, weight in zip(nodes, weights, strict=True):
        offset = radius * np.exp(1j * np.pi / 2 * (1 + node))
        solved = np.linalg.solve((centre + offset) * np.eye(len(matrix)) - matrix, basis.astype(complex))
        out += weight / 2 * (offset * solved).real
    return out


def largest(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    matrix: symmetric and positive semidefinite.  Eigenvalues that are zero
    within rounding are left out, so there may be fewer.
    """
    matrix = (matrix + matrix.T) / 2
    size = len(matrix)
    if not size or np.trace(matrix) <= 0 or wanted < 1:
        return np.zeros(0), np.zeros((size, 0))
    low, high, held = interval_of_largest(matrix, wanted)
    width = min(size, 2 * held + 8)
    while True:
        basis = np.random.default_rng(1).standard_normal((size, width))
        best = np.inf
        for _ in range(ROUNDS):
            basis, _ = np.linalg.qr(project(matrix, basis, low, high))
            values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ turn
            own = (values > low) & (values <= high)
            error = float(np.abs(matrix @ basis[:, own] - basis[:, own] * values[own]).max(initial=0))
            if own.sum() == held and error >= best / 2:
                break
            best = error if own.sum() == held else np.inf
        if own.sum() == held or width == size:
            break
        width = min(size, 2 * width)
    order = np.argsort(-values[own], kind="stable")[:wanted]
    vectors = basis[:, own][:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[own][order], vectors * signs
