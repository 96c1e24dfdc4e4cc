"""NumPy helpers for use inside tasks: 64-bit hashing, and flat arrays that hold many short runs."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_CHUNK_SIZE = 1 << 14


def cache_sized(function: Callable[..., np.ndarray]) -> Callable[..., np.ndarray]:
    """Apply an element-wise function of long arrays piece by piece, so that its temporaries stay in the cache."""

    @wraps(function)
    def in_pieces(*arrays: np.ndarray) -> np.ndarray:
        if len(arrays[0]) <= _CHUNK_SIZE:
            return function(*arrays)
        starts = range(0, len(arrays[0]), _CHUNK_SIZE)
        return np.concatenate(
            [
                function(*[array[start : start + _CHUNK_SIZE] for array in arrays])
                for start in starts
            ]
        )

    return in_pieces


@cache_sized
def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit values in which every output bit depends on every input bit."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of integers, in their own type; 0 for an empty run."""
    running = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[bounds])


def hash_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash per run of unsigned 64-bit values, which depends on their order."""
    return sum_segments(
        scramble(values + expand_ranges(0, lengths).view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(lengths),
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """True for the first element and wherever the value changes."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return changes


def unique_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each run's distinct values in ascending order, and the bounds of those shorter runs."""
    ordered = values.copy()
    for start, end in pairwise(bounds.tolist()):
        ordered[start:end].sort()
    is_new = differs_from_previous(ordered)
    is_new[bounds[bounds < len(ordered)]] = True
    kept = np.flatnonzero(is_new)
    return ordered[kept], np.searchsorted(kept, bounds)


def find_in_sorted(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    positions = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[positions] == wanted, positions, -1)
