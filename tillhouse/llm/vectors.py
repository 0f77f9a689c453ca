"""Hashing and grouping of numpy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def make_permutation_multipliers(count: int) -> np.ndarray:
    """Odd multipliers, each of which puts scrambled 32-bit values in another order, as MinHash needs."""
    return mix64(np.arange(count)).astype(np.uint32) | 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of groups of these sizes, its group and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order of appearance, and each value's place among them. It hashes and doesn't sort."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def is_first_occurrence(places: np.ndarray) -> np.ndarray:
    """Which of the places given by :func:`distinct` appear for the first time."""
    return np.diff(np.maximum.accumulate(places), prepend=-1) > 0


def factorize_within_groups(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places as by :func:`distinct`, where equal hashes count as equal only within a group."""
    return distinct(hashes + groups.view(np.uint64) * GOLDEN_GAMMA)[1]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
