"""Singular values and vectors of a small square matrix through its bidiagonal form.

Householder reflections make the matrix bidiagonal.  The dqds algorithm (differential
quotient-difference with shifts) then finds every singular value to high relative
accuracy, also the smallest, and a twisted factorisation gives the vector to each.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps
CLUSTER = 1e-6
"""Vectors of values closer than this, relatively, are made orthogonal explicitly."""


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U' a V``, and ``V``; ``U`` is not formed."""
    a = np.array(a, float)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        scale = np.abs(x).max(initial=0.0)
        if len(x) < 2 or not np.abs(x[1:]).any():
            return None
        v = x / scale
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        return v / np.linalg.norm(v)

    for k in range(n):
        v = reflector(a[k:, k].copy())
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = reflector(a[k, k + 1 :].copy())
        if v is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by dqds."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above]
    found: list[float] = []
    shifted, bound = 0.0, math.inf
    while q:
        if not e or e[-1] + 2 * math.sqrt(e[-1] * q[-1]) <= EPS * (shifted + q[-1]):
            found.append(shifted + q.pop())
            del e[-1:]
            bound = math.inf
            continue
        # The last row gives a lower bound of the least value unless that lies in another row, and
        # the last transformation an upper one.  A shift beyond the least value shows as a negative
        # entry; then a smaller one is tried, and none at all always works.
        shift = min(q[-1] - math.sqrt(q[-1] * e[-1]), bound)
        shift = max(shift, 0.0) or min(bound, q[-1]) / 4
        while True:
            new_q, new_e = [], []
            d = least = q[0] - shift
            for k in range(len(e)):
                total = d + e[k]
                if total > 0:
                    ratio = q[k + 1] / total
                    new_e.append(e[k] * ratio)
                    d = d * ratio - shift
                else:  # the matrix falls apart here
                    new_e.append(0.0)
                    d = q[k + 1] - shift
                new_q.append(total)
                least = min(least, d)
            new_q.append(d)
            if least >= 0 or shift == 0:
                break
            shift = shift / 4 if shift > EPS * shifted else 0.0
        q, e, bound = new_q, new_e, least
        shifted += shift
    return np.array(sorted(found, reverse=True))


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for some of its squared singular
    values, as columns."""
    top = np.abs(diagonal).max(initial=0.0)
    a = np.where(np.abs(diagonal) > EPS * EPS * top, diagonal, EPS * EPS * top)
    n = len(a)
    d, low = a * a, np.append(above / a[:-1], 0.0)  # the matrix's square is L D L'
    vectors = np.zeros((n, len(squares)))
    for column, value in enumerate(squares):
        tiny = EPS * EPS * value
        down, s = np.zeros(n), np.full(n, -value)
        for i in range(n - 1):
            pivot = d[i] + s[i] or tiny
            down[i] = d[i] * low[i] / pivot
            s[i + 1] = down[i] * low[i] * s[i] - value
        up, p = np.zeros(n), np.full(n, d[-1] - value)
        for i in range(n - 2, -1, -1):
            pivot = d[i] * low[i] ** 2 + p[i + 1] or tiny
            up[i] = low[i] * d[i] / pivot
            p[i] = p[i + 1] * d[i] / pivot - value
        near = [c for c in range(column) if abs(squares[c] - value) <= CLUSTER * value]
        # The two factorisations meet where their gap is least.
        for twist in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= vectors[:, near] @ (vectors[:, near].T @ z)
            if np.linalg.norm(z) > 0.1:
                break
        vectors[:, column] = z / np.linalg.norm(z)
    return vectors
