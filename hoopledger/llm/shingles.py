"""Word shingle sets, stored as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hoopledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    unique_per_segment,
    expand_ranges,
    find_in_sorted,
    scramble,
    sum_segments,
)
from hoopledger.llm.words import tokenize


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts. The set for text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
        words = tokenize(texts)
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = expand_ranges(words.bounds[:-1], counts)
        widths = np.repeat(widths, counts)
        shingle_hashes = widths.astype(np.uint64)
        for offset in range(width):
            word_hashes = words.hashes.take(starts + offset, mode="clip")
            np.add(
                shingle_hashes * GOLDEN_GAMMA,
                word_hashes,
                out=shingle_hashes,
                where=offset < widths,
            )
        return cls(
            *unique_per_segment(scramble(shingle_hashes), lengths_to_offsets(counts))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit hash of each set, as two 64-bit columns."""
        return np.column_stack(
            [
                sum_segments(values, self.bounds)
                for values in (self.hashes, scramble(self.hashes))
            ]
        )

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size between the set at ``index`` and each set in ``other_indices``."""
        sizes = self.sizes[other_indices]
        other_hashes = self.hashes[expand_ranges(self.bounds[other_indices], sizes)]
        is_shared = (
            find_in_sorted(
                self.hashes[self.bounds[index] : self.bounds[index + 1]], other_hashes
            )
            >= 0
        )
        return sum_segments(is_shared.astype(np.int64), lengths_to_offsets(sizes))
