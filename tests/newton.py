"""Check solver for the L2 logistic regression objective (tests only).

Minimizes ``0.5 * |w|^2 + C * sum_i s_i * log(1 + exp(-y_i (w.x_i + b)))``
with ``y`` in {-1, +1} and an unpenalized intercept ``b``, by Newton's
method on the full (small) design matrix.
"""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y01: np.ndarray, s: np.ndarray | None = None, c: float = 1.0, iters: int = 100):
    n, d = x.shape
    s = np.ones(n) if s is None else s
    xa = np.hstack([x, np.ones((n, 1))])
    y = 2.0 * y01 - 1.0
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        z = xa @ theta
        p = 1.0 / (1.0 + np.exp(y * z))
        grad = reg @ theta - c * xa.T @ (s * y * p)
        w = c * s * p * (1 - p)
        hess = reg + xa.T @ (xa * w[:, None])
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta[:d], theta[d]
