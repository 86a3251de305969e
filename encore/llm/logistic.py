"""Small logistic regressions, fitted in numpy on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def fit_dense(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Newton's method; ``x`` gets a column of ones, whose weight comes last.

    With one class only, or no rows, the weights stay where the ridge leaves
    them, so predictions remain finite.
    """
    a = np.c_[x, np.ones(len(x))]
    w = np.zeros(a.shape[1])
    if not len(a):
        return w
    for _ in range(steps):
        p = sigmoid(a @ w)
        hessian = (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, a.T @ (p - y) + ridge * w)
    return w


def fit_sparse(
    rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, size: int, ridge: float = 1e-5, steps: int = 80, rate: float = 0.5
) -> tuple[np.ndarray, float]:
    """Full-batch Adam over sparse rows of (distinct feature numbers, values)."""
    w, bias = np.zeros(size), 0.0
    if not rows:
        return w, bias
    cols = np.concatenate([c for c, _ in rows])
    vals = np.concatenate([v for _, v in rows]).astype(np.float64)
    owner = np.repeat(np.arange(len(rows)), [len(c) for c, _ in rows])
    m, v, mb, vb = np.zeros(size), np.zeros(size), 0.0, 0.0
    balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for t in range(1, steps + 1):
        z = np.bincount(owner, vals * w[cols], len(rows)) + bias
        error = (sigmoid(z) - y) * balance
        g = np.bincount(cols, vals * error[owner], size) + ridge * w
        gb = error.sum()
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        mb, vb = 0.9 * mb + 0.1 * gb, 0.99 * vb + 0.01 * gb * gb
        up, down = 1 - 0.9**t, 1 - 0.99**t
        w -= rate * (m / up) / (np.sqrt(v / down) + 1e-8)
        bias -= rate * (mb / up) / (np.sqrt(vb / down) + 1e-8)
    return w, bias
