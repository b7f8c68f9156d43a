"""Small linear models fitted on bounded samples: logistic regression and a linear SVM.

Both are solved by Newton steps on a ridge-regularised objective, so a fit on
some thousand rows of a hundred columns takes milliseconds and always ends at
the same weights.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


def with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _solve(hessian: np.ndarray, gradient: np.ndarray, ridge: float) -> np.ndarray:
    penalty = np.full(len(gradient), ridge)
    penalty[-1] = 1e-6
    return np.linalg.solve(hessian + np.diag(penalty), gradient)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant last.

    With one class only, the weights are zero and the constant follows from the
    smoothed share of that class.
    """
    x, w = with_constant(x), np.zeros(x.shape[1] + 1)
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    w[-1] = np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        return w
    for _ in range(steps):
        p = sigmoid(x @ w)
        pull = ridge * w
        pull[-1] = 0.0
        step = _solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]), x.T @ (y - p) - pull, ridge)
        w += step / max(1.0, np.abs(step).max() / 5.0)
        if np.abs(step).max() < 1e-7:
            break
    return w


def fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, the constant last; ``y`` is 0 or 1."""
    x, sign, w = with_constant(x), np.where(y > 0, 1.0, -1.0), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        inside = sign * (x @ w) < 1.0
        support = x[inside]
        new = _solve(support.T @ support, support.T @ sign[inside], ridge)
        done, w = np.abs(new - w).max() < 1e-8, new
        if done:
            break
    return w


def margin(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
