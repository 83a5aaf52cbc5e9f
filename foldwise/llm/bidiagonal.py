"""Singular values and right singular vectors of a square matrix, by bidiagonal form.

Householder reflections reduce the matrix to upper bidiagonal form. The differential quotient-difference algorithm with
shifts (dqds) finds the squared singular values, each to high relative accuracy, since it never subtracts but for the shift. A
twisted factorisation of the shifted product then gives each wanted vector directly.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
NEGLIGIBLE = (100 * EPS) ** 2
MOST_SWEEPS = 2000  # per value; a handful are needed


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, superdiagonal b and orthogonal V with matrix = U B V' for some orthogonal U."""
    m, size = np.array(matrix, float), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if norm == 0 or not np.any(x[1:]):
            return None
        v = x / norm
        v[0] += np.copysign(1.0, v[0])
        return v / np.linalg.norm(v)

    for k in range(size - 1):
        v = reflector(m[k:, k].copy())
        if v is not None:
            m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        v = reflector(m[k, k + 1 :].copy())
        if v is not None:
            m[k:, k + 1 :] -= 2 * np.outer(m[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One dqds transform; also its d values. None if the shift was above the least value."""
    d, quotients, differences, ds = q[0] - shift, [], [], []
    for above, nxt in zip(e, q[1:]):
        if d < 0:
            return None
        ds.append(d)
        top = d + above
        ratio = nxt / top if top > 0 else 0.0
        quotients.append(top)
        differences.append(above * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*quotients, d], differences, [*ds, d]


def squared_values(a: np.ndarray, b: np.ndarray) -> list[float]:
    """The squared singular values of a bidiagonal matrix, in no order."""
    found, todo = [], [((a**2).tolist(), (b**2).tolist(), 0.0)]
    while todo:
        q, e, total = todo.pop()
        for _ in range(MOST_SWEEPS * len(q)):
            while e and e[-1] <= NEGLIGIBLE * (total + q[-1]):
                found.append(total + q.pop())
                e.pop()
            if len(q) == 1:
                found.append(total + q[0])
                break
            cut = next((k for k, x in enumerate(e) if x <= NEGLIGIBLE * (total + min(q[k], q[k + 1]))), None)
            if cut is not None:
                todo += [(q[: cut + 1], e[:cut], total), (q[cut + 1 :], e[cut + 1 :], total)]
                break
            q, e, ds = _sweep(q, e, 0.0)
            # the d values of an unshifted sweep bound the least value from below: Newton's step from zero
            shift = 0.0 if min(ds) <= 0 else (1 - 4 * EPS) / sum(1 / d for d in ds)
            while shift > EPS * total * EPS:
                moved = _sweep(q, e, shift)
                if moved:
                    q, e, total = moved[0], moved[1], total + shift
                    break
                shift /= 2
        else:
            raise ArithmeticError("the singular values did not converge")
    return found


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from above and from below, and how nearly singular it is at each twist position."""
    size, square = len(a), a * a
    low = b / a[:-1]
    down, up = np.empty(max(size - 1, 0)), np.empty(max(size - 1, 0))
    s, p = np.empty(size), np.empty(size)
    tiny = EPS * EPS * max(value, float(square.max()))
    s[0] = -value
    for k in range(size - 1):
        pivot = s[k] + square[k] or tiny
        down[k] = square[k] * low[k] / pivot
        s[k + 1] = down[k] * low[k] * s[k] - value
    p[-1] = square[-1] - value
    for k in range(size - 2, -1, -1):
        pivot = square[k] * low[k] ** 2 + p[k + 1] or tiny
        up[k] = low[k] * square[k] / pivot
        p[k] = p[k + 1] * square[k] / pivot - value
    return down, up, s + p + value


def _vectors(a: np.ndarray, b: np.ndarray, values: list[float]) -> list[np.ndarray]:
    """Unit vectors of B'B for its given values, in the order of the values; close ones are made orthogonal."""
    done: list[np.ndarray] = []
    scale = float(np.abs(a).max() + np.abs(b).max(initial=0)) ** 2
    for value in values:
        down, up, gamma = _twisted(a, b, value)
        best, least = None, np.inf
        # the best twist gives the vector; others are only tried where values lie so close that it repeats a vector
        for twist in np.argsort(np.abs(gamma), kind="stable"):
            z = np.zeros(len(a))
            z[twist] = 1.0
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, len(a) - 1):
                z[k + 1] = -up[k] * z[k]
            for _ in range(4):  # what is left after one pass may be rounding, which the next ones clear
                z /= np.linalg.norm(z) or 1.0
                for other in done:
                    z -= (other @ z) * other
            z /= np.linalg.norm(z) or 1.0
            y = a * z + np.append(b * z[1:], 0.0)
            error = np.linalg.norm(a * y + np.append(0.0, b * y[:-1]) - value * z)
            if z.any() and error < least:
                best, least = z, error
            if least <= 20 * EPS * scale:
                break
        done.append(best)
    return done


def top_directions(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest squared singular values, falling, and their right singular vectors as columns.

    Values that are zero to working precision are left out. Each vector's largest component is positive.
    """
    size = matrix.shape[1]
    square = np.zeros((size, size))
    square[: len(matrix)] = matrix
    if not np.any(square):
        return np.empty(0), np.empty((size, 0))
    a, b, right = bidiagonalise(square)
    norm = max(np.abs(a).max(), np.abs(b).max(initial=0))
    joints = np.flatnonzero(np.abs(b) <= EPS * norm * 1e-2)
    blocks = list(zip([0, *(joints + 1).tolist()], [*(joints + 1).tolist(), size]))
    ranked = sorted(((v, block) for block in blocks for v in squared_values(a[block[0] : block[1]], b[block[0] : block[1] - 1])), reverse=True)
    ranked = [(v, block) for v, block in ranked[:k] if v > (size * EPS * norm) ** 2]
    vectors = np.zeros((size, len(ranked)))
    for start, end in {block for _, block in ranked}:
        places = [i for i, (_, block) in enumerate(ranked) if block == (start, end)]
        inner = np.where(np.abs(a[start:end]) < EPS * norm * 1e-2, EPS * norm * 1e-2, a[start:end])
        for i, z in zip(places, _vectors(inner, b[start : end - 1], [ranked[i][0] for i in places])):
            vectors[start:end, i] = z
    vectors = right @ vectors
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(ranked))])
    return np.array([v for v, _ in ranked]), vectors * signs
