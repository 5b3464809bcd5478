"""Turn a classifier's evidence into a chance, by logistic regression on counts."""

from __future__ import annotations

import numpy as np


def logistic_scale(evidence: np.ndarray, positives: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance of a positive, from the counts at each level of evidence.

    A weak pull towards zero keeps both finite where the levels separate the
    labels, or where there are no rows.
    """
    x, fit = np.column_stack([evidence, np.ones(len(evidence))]).astype(float), np.zeros(2)
    for _ in range(50):
        p = chance(x @ fit)
        gradient = x.T @ (positives - rows * p) - 0.1 * fit
        fit += np.linalg.solve((x.T * (rows * p * (1 - p))) @ x + 0.1 * np.eye(2), gradient)
    return float(fit[0]), float(fit[1])


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
