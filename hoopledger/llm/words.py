"""Splitting many texts into hashed words at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopledger.llm.arrays import (
    lengths_to_offsets,
    differs_from_previous,
    expand_ranges,
    hash_segments,
    scramble,
)

# For each byte value, whether it belongs to a word.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
LETTERS_AND_DIGITS = bytes(
    value >= 0x80 or bytes([value]).isalnum() for value in range(256)
)

# Texts are split in slices of about this size, so that the working arrays stay in the processor's cache.
MAX_BATCH_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts. Those of text ``i`` are at ``bounds[i]:bounds[i + 1]`` in the per-word arrays."""

    data: (
        np.ndarray
    )  # The bytes of all texts, A to Z lower-cased, each text followed by a line feed.
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def tokenize(
    texts: Sequence[bytes], word_bytes: bytes = NOT_WHITE_SPACE
) -> TokenizedTexts:
    """Find the words of UTF-8 texts, and give each a 64-bit hash that ignores the case of A to Z."""
    data = b"\n".join([*texts, b"\n" * 8]).lower()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        np.frombuffer(data, np.uint8),
        text_starts,
        bounds,
        starts,
        ends,
        hash_words(data, starts, ends),
    )


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text; none for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part has about ``size`` bytes of ``text`` before its last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(
            differs_from_previous(lengths_to_offsets(lengths)[:-1] // size)
        )
        for start, end in pairwise([*cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(
    data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash words eight bytes at a time. ``data`` must go on for seven bytes after the last word."""
    eight_bytes_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    folded = scramble(
        eight_bytes_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long = np.flatnonzero(lengths > 8)
    pieces = (lengths[long] - 1) >> 3
    piece_starts = np.repeat(starts[long], pieces) + 8 * expand_ranges(1, pieces)
    within_word = _LOW_BYTE_MASKS[
        np.minimum(np.repeat(ends[long], pieces) - piece_starts, 8)
    ]
    folded[long] ^= scramble(
        hash_segments(eight_bytes_from[piece_starts] & within_word, pieces)
    )
    return scramble(folded)
