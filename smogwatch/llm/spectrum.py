"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The signs of the pivots of an LDL' factorization of ``matrix - shift * I``
tell how many eigenvalues lie above the shift. Bisection on that count brackets
the k-th largest eigenvalue; Rayleigh quotient iteration, which converges
cubically, then finds it with its vector. An eigenvalue is accepted only
inside its own bracket, so the counts certify its number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Below this ratio of the largest diagonal to the largest other entry, a pair of rows is the safer pivot.
PAIR_PIVOT = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of an LDL' factorization.

    Pivots are chosen over the whole rest of the matrix. A pair of rows as a
    pivot has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        off = np.abs(np.triu(rest, 1))
        p, q = np.unravel_index(off.argmax(), off.shape)
        if diagonal[i] == off[p, q] == 0:
            break
        rows = [i] if diagonal[i] >= PAIR_PIVOT * off[p, q] else [int(p), int(q)]
        above += int(rest[i, i] > 0) if len(rows) == 1 else 1
        block, sides = rest[np.ix_(rows, rows)], np.delete(rest[rows], rows, axis=1)
        rest = np.delete(np.delete(rest, rows, 0), rows, 1) - sides.T @ np.linalg.solve(block, sides)
        rest = (rest + rest.T) / 2
    return above


def _orthogonal(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - found.T @ (found @ vector)
    return vector / np.linalg.norm(vector)


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, nudge: float) -> np.ndarray:
    """(matrix - shift I)^-1 vector; a shift that hits an eigenvalue exactly is moved by ``nudge``."""
    eye = np.eye(len(matrix))
    try:
        solved = np.linalg.solve(matrix - shift * eye, vector)
    except np.linalg.LinAlgError:
        solved = np.linalg.solve(matrix - (shift + nudge) * eye, vector)
    return solved if np.isfinite(solved).all() else vector


def _error(matrix: np.ndarray, value: float, vector: np.ndarray) -> float:
    return float(np.linalg.norm(matrix @ vector - value * vector))


def _iterate(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, finest: float) -> tuple[float, np.ndarray]:
    """Two steps with a fixed shift, to turn to the eigenvectors near it, then Rayleigh quotient iteration."""
    for _ in range(2):
        vector = _orthogonal(_solve(matrix, shift, vector, finest), found)
    for _ in range(10):
        value = vector @ matrix @ vector
        if _error(matrix, value, vector) <= finest:
            break
        vector = _orthogonal(_solve(matrix, value, vector, finest), found)
    return vector @ matrix @ vector, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows.

    Equal eigenvalues can't be told apart by counts; they get orthogonal
    vectors of their common space. The largest entry of each vector is
    positive, so a rerun gives the same signs.
    """
    size = len(matrix)
    count = min(count, size)
    values, vectors = np.zeros(count), np.zeros((0, size))
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if bound == 0:
        return values, np.eye(size)[:count]
    finest = 4 * size * EPS * bound
    for k in range(count):
        # Spread over all directions, the same on every run, and another for each k: of equal eigenvalues,
        # the first vector takes all that one start has in their space.
        start = np.cos((k + 1) * np.arange(1, size + 1) ** 2.0)
        # More than k eigenvalues lie above ``low``, and at most k above ``high``.
        low, above_low, high, above_high = -bound - finest, size, bound + finest, 0
        while True:
            narrow = high - low <= finest
            if narrow or (above_high, above_low) == (k, k + 1):
                value, vector = _iterate(matrix, (low + high) / 2, _orthogonal(start, vectors), vectors, finest)
                if narrow or low <= value <= high and _error(matrix, value, vector) <= 8 * finest:
                    break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values[k] = value
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors
