"""Sampling routines for a Gibbs sampler over the Pitman-Yor Chinese restaurant process.

Each draw is determined by a 64-bit key rather than by RNG state, so results are reproducible across task retries and
repartitioning.
"""

import numpy as np

from postwharf.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    run_length_encode,
    stable_argsort,
)

_TABULATED_CUSTOMERS = 128
_NEWTON_STEPS = 12
# Lower bound that avoids log(0). Its cube does not underflow a double.
_TINY = 1e-100


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Resample the number of tables occupied by each group of customers that share a dish.

    A customer joins a table of n others with weight n - ``discount``, or starts a new table with weight w, given by
    ``new_table_weights``. Marginalizing over seating arrangements, c customers occupy t tables with weight
    S(c, t) * w ** t, where S are the generalized Stirling numbers (Teh, "A Bayesian Interpretation of Interpolated
    Kneser-Ney", 2006). This allows a whole group to be resampled in one step. Groups too large for the precomputed
    values of S use a saddle-point approximation.
    """
    table_counts = np.minimum(customer_counts, 1)
    groups = np.flatnonzero(customer_counts > 1)
    groups = groups[stable_argsort(customer_counts[groups])]
    sizes, counts = run_length_encode(
        np.minimum(customer_counts[groups], _TABULATED_CUSTOMERS + 1)
    )
    stirling = log_stirling(_TABULATED_CUSTOMERS, discount)
    for size, indices in zip(sizes, np.split(groups, lengths_to_offsets(counts)[1:-1])):
        if size > _TABULATED_CUSTOMERS:
            table_counts[indices] = _sample_large_group_tables(
                customer_counts[indices],
                new_table_weights[indices],
                discount,
                keys[indices],
            )
            continue
        log_weights = stirling[size, 1 : size + 1, None] + np.arange(size)[
            :, None
        ] * np.log(new_table_weights[indices])
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        table_counts[indices] += (
            cumulative < _uniform(keys[indices]) * cumulative[-1]
        ).sum(axis=0)
    return table_counts


def sample_gamma(shape: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Draw exact unit-scale gamma variates by rejection sampling (Marsaglia and Tsang, 2000).

    Rejected draws are retried with a rehashed key. Shapes below 1 are incremented by 1 and their variates scaled down.
    """
    is_small = shape < 1
    shifted_shape = shape + is_small - 1 / 3
    variates = np.empty(len(shape))
    pending = np.arange(len(shape))
    attempt_keys = splitmix64(keys)
    while len(pending):
        normal = _normal(attempt_keys)
        pending_shape = shifted_shape[pending]
        cube = np.maximum(1 + normal / np.sqrt(9 * pending_shape), _TINY) ** 3
        variates[pending] = pending_shape * cube
        attempt_keys = splitmix64(attempt_keys)
        rejected = np.log(_uniform(attempt_keys)) > normal**2 / 2 + pending_shape * (
            1 - cube + np.log(cube)
        )
        pending = pending[rejected]
        attempt_keys = splitmix64(attempt_keys[rejected])
    variates[is_small] *= _uniform(keys[is_small]) ** (1 / shape[is_small])
    return np.maximum(variates, _TINY)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of log S(c, t) for all c and t up to ``max_customers``."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(table, 0.0)
    for n in range(1, max_customers):
        log_join_weights = (
            np.log(n - discount * np.arange(1, n + 1)) + table[n, 1 : n + 1]
        )
        table[n + 1, 1 : n + 1] = np.logaddexp(table[n, :n], log_join_weights)
    return table


def _sample_large_group_tables(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The saddle point z solves new_table_weights * z * (1 - z) ** (discount - 1) = customer_counts - 1 and is found by
    Newton's method in logit space.
    """
    n_others = customer_counts - 1
    logit = np.zeros(len(customer_counts))
    for _ in range(_NEWTON_STEPS):
        log_z = -np.logaddexp(0, -logit)
        log_one_minus_z = -np.logaddexp(0, logit)
        logit -= (
            np.log(new_table_weights / n_others)
            + log_z
            + (discount - 1) * log_one_minus_z
        ) / (1 - discount * np.exp(log_z))
    mean = -new_table_weights * np.expm1(discount * log_one_minus_z) / discount
    variance = np.maximum(
        mean - n_others * np.exp(log_one_minus_z) / (1 - discount * np.exp(log_z)), 0
    )
    return 1 + np.clip(np.rint(mean + np.sqrt(variance) * _normal(keys)), 0, n_others)


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((splitmix64(keys) >> 12) + 0.5) / 2**52


def _normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_uniform(keys))) * np.cos(2 * np.pi * _uniform(~keys))
