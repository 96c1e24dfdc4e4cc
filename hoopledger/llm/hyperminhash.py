"""HyperMinHash sketches (Yu and Weber, IEEE TKDE 2020): MinHash in 16 bits per bucket, for sets of any size.

The top bits of a hash select its bucket. Each register encodes the remaining bits of the bucket's minimum hash like a
small floating-point number: the count of leading zeros, followed by the ten bits after the first set bit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopledger.llm.arrays import differs_from_previous, get_segment_ids, scramble
from hoopledger.llm.shingles import ShingleSets

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

_MAX_LEADING_ZEROS = 31
# The top bit marks an empty bucket.
_EMPTY = 1 << 15


def build_sketches(sets: ShingleSets) -> np.ndarray:
    """Build a sketch for each shingle set, returning one row of registers per set."""
    slots = get_segment_ids(sets.sizes) * BUCKETS + (
        sets.hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    is_bucket_min = differs_from_previous(slots)
    fraction, exponent = np.frexp(
        ((sets.hashes[is_bucket_min] << BUCKET_BITS >> 11) | 1) * 2.0**-53
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(sets.sizes), BUCKETS), _EMPTY, REGISTER_DTYPE)
    registers.ravel()[slots[is_bucket_min]] = (
        np.minimum(-exponent, _MAX_LEADING_ZEROS) << MANTISSA_BITS | mantissa
    )
    _densify_buckets(registers)
    return registers


def band_keys(registers: Column, band_rows: int) -> Column:
    """Return an array with one hash per LSH band of ``band_rows`` registers in a serialized sketch."""
    width = band_rows * REGISTER_DTYPE.itemsize
    bands = range(BUCKETS // band_rows)
    return F.array(
        *[
            F.xxhash64(F.lit(band), F.substring(registers, band * width + 1, width))
            for band in bands
        ]
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's estimated Jaccard similarity to each other set, and the bucket count per estimate."""
    matches = np.count_nonzero((other_sketches == sketch) & (sketch < _EMPTY), axis=1)
    occupied = np.count_nonzero((other_sketches & sketch) < _EMPTY, axis=1)
    collisions = expected_collisions(size, other_sizes)
    return np.maximum(matches - collisions, 0) / (occupied - collisions), occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match due to limited precision, for disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers an interval that the
    mantissa divides into equal bins, and two minima collide if they fall into the same bin.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    edges = 0.5 ** np.arange(_MAX_LEADING_ZEROS + 1)
    interval_probs = np.diff(np.exp(-np.outer(rate + other_rates, edges)), axis=1)
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * (interval_probs @ edges[1:])
        / (1 << MANTISSA_BITS)
    )


def _densify_buckets(registers: np.ndarray) -> None:
    """Fill each empty bucket in place from the first non-empty one in its probe sequence (Shrivastava, ICML 2017).

    Otherwise all short texts would collide on their empty bands. The copied registers stay marked as empty.
    """
    is_empty = registers >= _EMPTY
    rows, buckets = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    probe_order = np.argsort(
        scramble(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(
            BUCKETS, BUCKETS
        )
    )
    for source_buckets in probe_order.T:
        if not len(rows):
            break
        candidates = registers[rows, source_buckets[buckets]]
        filled = candidates < _EMPTY
        registers[rows[filled], buckets[filled]] = candidates[filled] | _EMPTY
        rows, buckets = rows[~filled], buckets[~filled]
