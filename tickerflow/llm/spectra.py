"""Eigenvalues and eigenvectors of a sum of outer products, kept current one product at a time.

Adding ``row row'`` to a matrix with known eigenpairs moves its eigenvalues to the roots of a
secular equation, one between each two of the old ones. Directions that the row does not
touch, and all but one direction of an eigenvalue that stands several times, keep their
eigenpairs (deflation).
"""

from __future__ import annotations

import numpy as np

MOST_STEPS = 60
_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))`` for rising ``poles`` and positive ``weights``.

    Also returns ``root - pole`` for every pole (rows) and root (columns). These differences are
    taken from the pole nearest to each root, so that they keep their digits where a root all
    but meets a pole.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    near = np.arange(len(poles))
    middle = poles + gaps / 2
    right = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) < 0
    right[-1] = False  # there is no pole beyond the last root
    near[right] += 1
    apart = poles[:, None] - poles[near]
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    step = (low + high) / 2
    for _ in range(MOST_STEPS):
        share = weights[:, None] / (apart - step)
        height = 1 + share.sum(axis=0)
        low, high = np.where(height < 0, step, low), np.where(height < 0, high, step)
        # Newton's method on the function times the distance to the nearest pole, which has no pole there.
        slope = height + step * (share / (apart - step)).sum(axis=0)
        onward = step - step * height / np.where(slope == 0, 1, slope)
        done = np.abs(onward - step) <= 64 * _EPS * np.abs(step)
        step = np.where(done, step, np.where((onward > low) & (onward < high), onward, (low + high) / 2))
        if done.all():
            break
    return poles[near] + step, step - apart


def add_outer_product(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs (rising values, vectors as columns) of a matrix after ``row row'`` is added to it."""
    share = vectors.T @ row
    small = 8 * _EPS * max(float(values[-1]), float(share @ share))
    if not small > 0:
        return values, vectors
    vectors = vectors.copy()
    starts = np.flatnonzero(np.append(True, np.diff(values) > small))
    ends = np.append(starts[1:], len(values))
    several = ends - starts > 1
    for a, b in zip(starts[several], ends[several]):
        length = np.linalg.norm(share[a:b])
        if length > 0:
            # One reflection turns the group so that only its last direction takes part.
            mirror = share[a:b].copy()
            turned = -np.copysign(length, mirror[-1])
            mirror[-1] -= turned
            mirror /= np.linalg.norm(mirror)
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            share[a:b] = 0
            share[b - 1] = turned
    moved = np.flatnonzero(np.abs(share) * np.linalg.norm(share) > small)
    if len(moved):
        poles = values[moved]
        roots, apart = secular_roots(poles, share[moved] ** 2)
        # The shares for which these roots are exact give vectors at right angles, however close the roots are.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        exact = np.copysign(np.sqrt(np.abs(np.prod(apart / between, axis=1))), share[moved])
        turn = exact[:, None] / apart
        turn /= np.linalg.norm(turn, axis=0)
        values = values.copy()
        values[moved] = roots
        vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def folded(rows: np.ndarray) -> np.ndarray:
    """At most as many rows as there are columns, with the same sum of outer products."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def add_rows(values: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs after the outer products of all ``rows`` are added, one after another."""
    for row in rows:
        values, vectors = add_outer_product(values, vectors, row)
    return values, vectors
