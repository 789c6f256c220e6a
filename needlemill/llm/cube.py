"""Balanced sampling by the cube method (Deville and Tillé, "Efficient balanced sampling", 2004).

The sample is balanced on two totals: document count and total document size.
"""

import numpy as np

MAX_LANDING_UNITS = 14
ROUNDING_TOLERANCE = 1e-9
# Landing phase weight: a count error of one costs as much as this fraction of the mean size.
DOCUMENT_WEIGHT = 0.05


def undecided_indices(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``MAX_LANDING_UNITS`` are undecided.

    Three units and two constraints leave one direction in the null space. All triples of adjacent
    units step along their directions at once, forwards or backwards, until a probability reaches a
    bound. The sign is drawn so that every probability is a martingale. Both totals are preserved.
    """
    probabilities = probabilities.copy()
    while (
        n_undecided := len(units := undecided_indices(probabilities))
    ) > MAX_LANDING_UNITS:
        triples = units[
            : 3 * min(n_undecided // 3, n_undecided - MAX_LANDING_UNITS)
        ].reshape(-1, 3)
        current = probabilities[triples]
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward_step = _max_step_size(current, direction)
        backward_step = _max_step_size(current, -direction)
        is_forward = (
            rng.random(len(current)) * (forward_step + backward_step) < backward_step
        )
        updated = (
            current
            + np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )
        is_decided = np.abs(updated - updated.round()) < ROUNDING_TOLERANCE
        probabilities[triples] = np.where(is_decided, updated.round(), updated)
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide the remaining units by exhaustive search, minimizing the error in the totals.

    For these units only, balance takes priority over exact inclusion probabilities.
    """
    units = rng.permutation(undecided_indices(probabilities))
    if len(units) == 0:
        return probabilities
    candidates = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    deltas = candidates - probabilities[units]
    size_errors = deltas @ (sizes[units] / sizes[units].mean())
    costs = size_errors**2 + (DOCUMENT_WEIGHT * deltas.sum(axis=1)) ** 2
    selection = probabilities.copy()
    selection[units] = candidates[np.argmin(costs.round(12))]
    return selection


def _max_step_size(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple within [0, 1]."""
    distances = np.where(direction > 0, 1 - probabilities, probabilities)
    with np.errstate(divide="ignore"):
        return (distances / np.abs(direction)).min(axis=1)
