"""Tests for tokenization, batch splitting and varint encoding against plain Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopledger.llm.parcels import encode_varints, decode_varints
from hoopledger.llm.words import split_batches, tokenize, encode_utf8
from tests.llm.support import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAb\0éÉ \t\n\x0b\x1c\xa0😀", max_size=40), max_size=6)
)
def test_token_hashes_are_equal_iff_words_are_equal(texts):
    tokens = tokenize(encode_utf8(pa.array(texts, pa.string())))
    expected = [word for text in texts for word in words_of(text)]
    assert tokens.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, tokens.hashes, strict=True)))
        == len(set(expected))
        == len(set(tokens.hashes))
    )


def test_split_batches_preserves_rows_and_order():
    texts = ["a" * 3, None, "b" * 50, "", "c", "d" * 9, "e"]
    batches = list(split_batches([pa.record_batch({"text": texts})], size=10))
    assert len(batches) == 3
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**63 - 1) | st.sampled_from([127, 128, 128**2 - 1, 128**2]),
        max_size=20,
    )
)
def test_varint_encoding_round_trips(values):
    encoded = encode_varints(
        np.array(values, np.int64)[:, None],
        np.array([0, len(values) // 2, len(values)]),
    )
    assert decode_varints(encoded).tolist() == values
    assert decode_varints(encoded[1:]).tolist() == values[len(values) // 2 :]
