"""Balanced sampling of a single block of units using the cube method (Deville and Tillé, 2004)."""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9


def run_flight_phase(
    probabilities: np.ndarray, balance_matrix: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move probabilities to 0 or 1, preserving their expectation and the totals ``probabilities @ balance_matrix``.

    Each step moves randomly forwards or backwards along a direction in the null space of the constraints until a unit
    reaches 0 or 1. At most one unit per constraint remains undecided. Earlier units are moved most, so those with the
    highest rounding cost should come first.
    """
    updated_probs = _snap_to_bounds(probabilities)
    undecided = np.flatnonzero(updated_probs % 1)
    while (
        direction := _find_null_space_direction(balance_matrix[undecided])
    ) is not None:
        current = updated_probs[undecided]
        is_increasing = direction > 0
        magnitude = np.maximum(np.abs(direction), 1e-300)
        forward_step = (np.where(is_increasing, 1 - current, current) / magnitude).min()
        backward_step = (
            np.where(is_increasing, current, 1 - current) / magnitude
        ).min()
        step = (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        updated_probs[undecided] = current = _snap_to_bounds(current + step * direction)
        undecided = undecided[(current > 0) & (current < 1)]
    return updated_probs


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few units left undecided by the flight phase, minimizing the change in the total of ``sizes``."""
    rounded_probs = probabilities.copy()
    undecided = np.flatnonzero(rounded_probs % 1)
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    rounded_probs[undecided] = roundings[
        np.abs((roundings - rounded_probs[undecided]) @ sizes[undecided]).argmin()
    ]
    return rounded_probs


def _snap_to_bounds(probabilities: np.ndarray) -> np.ndarray:
    rounded = np.rint(probabilities)
    return np.where(
        np.abs(probabilities - rounded) < _TOLERANCE, np.abs(rounded), probabilities
    )


def _find_null_space_direction(balance_matrix: np.ndarray) -> np.ndarray | None:
    """Project the axis of the first movable unit onto the null space, or return None if no unit can move."""
    if len(balance_matrix) == 0:
        return None
    basis, singular_values, _ = np.linalg.svd(balance_matrix, full_matrices=False)
    basis = basis[:, singular_values > 1e-13 * singular_values[0]]
    can_move = np.square(basis).sum(axis=1) < 1 - _TOLERANCE
    unit_idx = can_move.argmax()
    if not can_move[unit_idx]:
        return None
    direction = basis @ -basis[unit_idx]
    direction[unit_idx] += 1
    return direction
