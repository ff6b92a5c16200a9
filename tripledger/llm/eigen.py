"""Leading eigenpairs of a symmetric operator that is known only through its products with vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Ritz vectors carried along beyond those asked for; they make the last ones converge faster.
GUARDS = 4


def _new_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns of ``known``."""
    kept = np.zeros((len(vectors), 0))
    for v in vectors.T:
        size = np.linalg.norm(v)
        against = np.hstack([known, kept])
        for _ in range(3):
            v = v - against @ (against.T @ v)
        left = np.linalg.norm(v)
        if left > 1e-10 * size and against.shape[1] < len(v):
            v = v / left
            kept = np.hstack([kept, (v - against @ (against.T @ v))[:, None]])
            kept[:, -1] /= np.linalg.norm(kept[:, -1])
    return kept


def _corrections(product: Callable[[np.ndarray], np.ndarray], known: np.ndarray, values: np.ndarray,
                 residuals: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of the correction equations of several Ritz pairs, by ``steps`` of MINRES each.

    The equation of a pair is ``P (A - value) P t = -residual`` with P projecting out ``known``. The equations
    advance together, so that a step multiplies all their vectors by A at once.
    """
    project = lambda m: m - known @ (known.T @ m)
    divide = lambda m, size: np.divide(m, size, out=np.zeros_like(m), where=size > 0)
    right = project(-residuals)
    start = np.linalg.norm(right, axis=0)
    lanczos, diagonal, beside = [divide(right, start)], [], []
    for _ in range(steps):
        v = lanczos[-1]
        w = project(product(v) - v * values)
        diagonal.append((v * w).sum(0))
        for earlier in lanczos:
            w = w - earlier * (earlier * w).sum(0)
        beside.append(np.linalg.norm(w, axis=0))
        lanczos.append(divide(w, beside[-1]))
    out = np.zeros_like(right)
    for j in range(right.shape[1]):
        band = np.zeros((steps + 1, steps))
        for k in range(steps):
            band[k, k], band[k + 1, k] = diagonal[k][j], beside[k][j]
            if k + 1 < steps:
                band[k, k + 1] = beside[k][j]
        weights = np.linalg.lstsq(band, np.eye(steps + 1)[0] * start[j], rcond=None)[0]
        out[:, j] = sum(w * v[:, j] for w, v in zip(weights, lanczos))
    return out


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner_steps: int = 3,
                       tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors, by the Jacobi-Davidson method.

    ``product(m)`` multiplies the operator, of ``size`` rows, by the columns of ``m``. A Rayleigh-Ritz step finds
    the best pairs in a subspace, which then grows by a correction for each pair that isn't done. A pair is locked when its
    residual is at most ``tolerance`` times the largest eigenvalue and those before it are locked; later pairs
    are searched beside the locked ones. Small operators end with the whole space as subspace, which is exact.
    """
    count = min(count, size)
    most = max(4 * (count + GUARDS), 2)
    locked, values, largest = np.zeros((size, 0)), [], 0.0
    chance = np.random.default_rng(1)
    basis = _new_directions(chance.normal(size=(size, min(size, count + GUARDS))), locked)
    image = product(basis) if count else basis
    while len(values) < count:
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, abs(ritz[0]))
        left = count - len(values)
        residuals = image[:, :left] - basis[:, :left] * ritz[:left]
        residuals -= locked @ (locked.T @ residuals)
        done = np.linalg.norm(residuals, axis=0) <= tolerance * largest
        if locked.shape[1] + basis.shape[1] == size:
            done[:] = True
        ready = len(done) if done.all() else int(np.argmin(done))
        values += ritz[:ready].tolist()
        locked = np.hstack([locked, basis[:, :ready]])
        basis, image, ritz, residuals = basis[:, ready:], image[:, ready:], ritz[ready:], residuals[:, ready:]
        left -= ready
        if not left:
            break
        wanted = _corrections(product, np.hstack([locked, basis[:, :left]]), ritz[:left], residuals, inner_steps)
        new = _new_directions(wanted, np.hstack([locked, basis]))
        if not new.shape[1]:
            new = _new_directions(chance.normal(size=(size, 1)), np.hstack([locked, basis]))
        if basis.shape[1] + new.shape[1] > most:
            basis, image = basis[:, :left + GUARDS], image[:, :left + GUARDS]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    return np.array(values), locked
