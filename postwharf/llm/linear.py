"""Logistic regression on hashed features, for classifiers that are fitted on a bounded sample."""

from dataclasses import dataclass

import numpy as np

from postwharf.llm.arrays import lengths_to_offsets, row_sums

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as ragged arrays of feature indices and their values."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the log-odds for each row, with one column per classifier (row of ``weights``)."""
        margins = np.zeros((len(self.lengths), len(weights)))
        for column, classifier_weights in enumerate(weights):
            margins[:, column] = row_sums(
                classifier_weights[self.features] * self.values, self.lengths
            )
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_classifiers(
    rows: SparseRows, targets: np.ndarray, num_features: int, epochs: int, rate: float
) -> np.ndarray:
    """Fit ``num_features`` weights per column of the binary ``targets``, using AdaGrad with a seeded row shuffle."""
    weights = np.zeros((num_features, targets.shape[1]), np.float32)
    squared_grads = np.full(num_features, 1e-3, np.float32)
    targets = targets.astype(np.float32)
    offsets = lengths_to_offsets(rows.lengths)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(targets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            active_weights = weights.take(features, axis=0)
            errors = sigmoid(values @ active_weights) - targets[row]
            max_error = np.abs(errors).max(initial=0)
            if max_error > 1e-3:
                squared_grads[features] += (values * max_error) ** 2
                weights[features] = active_weights - np.outer(
                    rate * values / np.sqrt(squared_grads[features]), errors
                )
    return np.ascontiguousarray(weights.T)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Calibrate log-odds by Platt scaling (Platt, 1999), returning a slope per ``margins`` column, then an intercept.

    Targets are smoothed, and the fit is weakly regularized towards the mean margin, which is the result without labels.
    """
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(labels == 0)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.append(np.full(margins.shape[1], 1 / margins.shape[1]), 0.0)
    coefficients = np.zeros(len(prior))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + coefficients - prior
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients
