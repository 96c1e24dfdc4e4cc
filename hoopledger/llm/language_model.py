"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus itself (Teh, ACL 2006).

In the Chinese restaurant process representation, each context word has a restaurant for the words that follow it. Each
of its tables is a customer in the shared parent restaurant, whose base distribution is uniform over the vocabulary plus
one unknown word. A Gibbs sweep samples the parent's word probabilities, resamples all bigram table counts given those,
and then resamples the parent's. A token's probability is its predictive probability averaged over the last sweeps.

The model is fully distributed. Documents are hash-partitioned into blocks of bounded size, each bigram is owned by one
of the blocks that contain it, and blocks fetch global counts for their words and bigrams through :mod:`.parcels`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.llm import parcels
from hoopledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    cache_sized,
    differs_from_previous,
    scramble,
    sum_segments,
)
from hoopledger.llm.documents import deduplicate_by_id
from hoopledger.llm.seating import Restaurant, gamma
from hoopledger.llm.staging import staged
from hoopledger.llm.words import split_batches, tokenize, encode_utf8
from hoopledger.operators.joins import union_all
from hoopledger.scratch import cached, scratch_scope, write_scratch_table
from hoopledger.workspace import Workspace

BLOCK_BYTES = 8 << 20

# The token that ends every text, and is also the context of a text's first word.
_END_TOKEN = np.uint64(0)
_BYTES_PER_ROW = 64

_BIGRAM_STATE_SCHEMA = "block int, words binary, fixed binary, dishes binary"
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class PitmanYorModel:
    """Hyperparameters for both levels of the model, and the number of burn-in and sampling sweeps."""

    contexts: Restaurant = Restaurant(discount=0.85, strength=10.0)
    parent: Restaurant = Restaurant(discount=0.7, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0


class _SeatingCounts(NamedTuple):
    """Customer and table counts, either as per-word arrays or as totals over all words."""

    tokens: (
        np.ndarray | int
    )  # Occurrences in training, equal to the customer count of the word's own restaurant.
    context_tables: np.ndarray | int
    parent_customers: np.ndarray | int
    parent_tables: np.ndarray | int


@staged
def score_texts(
    docs: DataFrame,
    model: PitmanYorModel = PitmanYorModel(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows of ``doc_id`` and ``text`` where ``training`` is true, then score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens are identified by
    64-bit hashes. The result has ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, the log10 probabilities ``base_score`` (unigrams with add-0.5 smoothing) and ``score``, and
    ``perplexity``. It depends on ``model.seed``, but not on the partitioning or on ``block_bytes``.

    A null or empty text has only the end token, and a null ``training`` is treated as false. With no training data,
    every token is unknown and every score is 0. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the greatest text.
    """
    text = F.coalesce("text", F.lit(""))
    training = F.coalesce("training", F.lit(False))
    texts = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), text.alias("text"), training.alias("training")
        )
    )
    corpus_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    )
    num_shards = corpus_bytes // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    blocks = parcels.repartition_by_index(
        texts.withColumn("block", block), "block", num_shards
    )

    requests = _apply_per_block(
        lambda rows: _request_bigram_counts(rows, num_shards),
        parcels.REQUEST_SCHEMA,
        num_shards,
        blocks,
    )
    bigram_counts = write_scratch_table(parcels.sum_by_key(requests, num_shards))
    workspace = Workspace(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        bigram_state = write_scratch_table(
            _apply_per_block(
                _build_bigram_state,
                _BIGRAM_STATE_SCHEMA,
                num_shards,
                blocks,
                bigram_counts,
            )
        )
        with cached(
            parcels.repartition_by_index(bigram_state, "block", num_shards)
        ) as bigram_state:
            sweeps, seatings = _run_gibbs_sampler(
                bigram_state, model, num_shards, workspace
            )

    replies = [
        rows.withColumn("sweep", F.lit(sweep.number))
        for sweep, rows in zip(sweeps, seatings)
    ]
    replies = union_all([bigram_counts.withColumn("sweep", F.lit(None)), *replies])
    scores = _apply_per_block(
        lambda rows, block_replies: _score_block(rows, block_replies, sweeps),
        _SCORE_SCHEMA,
        num_shards,
        blocks,
        replies,
    )
    return scores.select(
        *("doc_id", "training", "n_tokens", "n_known"),
        F.lit(sweeps[0].totals.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """Global seating counts after ``number`` sweeps, with methods to sample the next sweep."""

    model: PitmanYorModel
    number: int
    vocabulary: int
    totals: _SeatingCounts

    def parent_probabilities(self, counts: _SeatingCounts) -> np.ndarray:
        parent = self.model.parent
        customers = self.totals.parent_customers
        backoff_prob = parent.parent_share(self.totals.parent_tables, customers) / (
            self.vocabulary + 1
        )
        return (
            parent.own_share(counts.parent_customers, counts.parent_tables, customers)
            + backoff_prob
        )

    def reseat_pairs(
        self,
        words: np.ndarray,
        counts: _SeatingCounts,
        context: np.ndarray,
        word: np.ndarray,
        customers: np.ndarray,
    ) -> np.ndarray:
        """Resample the table count of each bigram. ``context`` and ``word`` are indices into ``words``."""
        # Sample the parent's Dirichlet probabilities as Gamma variates, whose sum over all words is close to its mean.
        mass = self.model.parent.strength + self.totals.parent_customers
        word_ids = np.flatnonzero(np.bincount(word))
        context_ids = np.flatnonzero(np.bincount(context))
        parent_probs = np.zeros(len(words))
        context_weights = np.zeros(len(words))
        parent_probs[word_ids] = (
            gamma(
                mass * self.parent_probabilities(counts)[word_ids],
                self._keys(words[word_ids], 0),
            )
            / mass
        )
        tables = counts.context_tables[context_ids]
        context_weights[context_ids] = self.model.contexts.draw_appetites(
            tables, self._keys(words[context_ids], 1)
        )
        keys = self._keys(_hash_bigrams(words[context], words[word]), 2)
        return self.model.contexts.draw_tables(
            customers, context_weights[context] * parent_probs[word], keys
        )

    def reseat_parent(self, words: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Resample the parent's table counts and append them to ``sums`` as the last column."""
        parent = self.model.parent
        parent_key = self._keys(np.zeros(1, np.uint64), 3)
        (parent_weight,) = parent.draw_appetites(
            np.array([self.totals.parent_tables]), parent_key
        )
        odds = np.full(len(words), parent_weight / (self.vocabulary + 1))
        return np.column_stack(
            [sums, parent.draw_tables(sums[:, -1], odds, self._keys(words, 4))]
        )

    def _keys(self, hashes: np.ndarray, stream_id: int) -> np.ndarray:
        return hashes ^ np.random.SeedSequence(
            [self.model.seed, self.number, stream_id]
        ).generate_state(1, np.uint64)


def _run_gibbs_sampler(
    bigram_state: DataFrame,
    model: PitmanYorModel,
    num_shards: int,
    workspace: Workspace,
) -> tuple[list[_GibbsSweep], list[DataFrame]]:
    """Run the sampler from one table per bigram, persisting the seating after burn-in and after each later sweep."""

    def init_parent_tables(_: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.column_stack([sums, np.minimum(sums[:, -1], 1)])

    def run_sweep(sweep: _GibbsSweep, seating: DataFrame) -> DataFrame:
        requests = _apply_per_block(
            lambda state, replies: _sample_block_seating(
                state, num_shards, sweep, replies
            ),
            schema,
            num_shards,
            bigram_state,
            seating,
        )
        return parcels.sum_by_key(requests, num_shards, sweep.reseat_parent)

    sweeps = []
    seatings = []
    schema = parcels.REQUEST_SCHEMA
    initial_requests = _apply_per_block(
        lambda state: _sample_block_seating(state, num_shards),
        schema,
        num_shards,
        bigram_state,
    )
    for number in range(model.burn_in + model.samples + 1):
        seating = (
            run_sweep(sweeps[-1], seatings[-1])
            if number
            else parcels.sum_by_key(initial_requests, num_shards, init_parent_tables)
        )
        seatings.append(
            write_scratch_table(seating)
            if number < model.burn_in
            else workspace.write(seating, str(number))
        )
        totals = _SeatingCounts(
            *parcels.compute_grand_totals(seatings[-1], len(_SeatingCounts._fields))
        )
        sweeps.append(
            _GibbsSweep(
                model,
                number,
                sweeps[0].vocabulary if number else totals.parent_tables,
                totals,
            )
        )
    return sweeps[model.burn_in :], seatings[model.burn_in :]


def _apply_per_block(
    func: Callable,
    schema: str,
    num_blocks: int,
    df: DataFrame,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each block of the already partitioned ``df``, cogrouped with ``replies`` if provided."""
    groups = df.groupBy("block")
    if replies is not None:
        groups = groups.cogroup(
            parcels.repartition_by_index(
                replies.drop("subtotals"), "block", num_blocks
            ).groupBy("block")
        )
    return groups.applyInArrow(func, schema)


@cache_sized
def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each bigram, leaving the lowest bit clear so that it can carry a flag through a sort."""
    return scramble(contexts * GOLDEN_GAMMA + words) << 1


def _tokenize(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts, and the token count of each text."""
    tokens, token_counts = [], []
    for batch in split_batches(rows.to_batches()):
        words = tokenize(encode_utf8(batch["text"]))
        tokens.append(np.insert(words.hashes, words.bounds[1:], _END_TOKEN))
        token_counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(token_counts)


@dataclass(frozen=True)
class _BigramBlock:
    """A block's distinct ``words`` and bigrams sorted by hash, and the index of the bigram ending at each token.

    Each bigram is stored as a ``context`` index and a ``word`` index into ``words``.
    """

    words: np.ndarray
    context: np.ndarray
    word: np.ndarray
    pair_of_token: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _BigramBlock:
        tokens, token_counts = _tokenize(rows)
        word_ids, words = pd.factorize(tokens, sort=True, size_hint=len(tokens) // 8)
        keys = _hash_bigrams(np.roll(tokens, 1), tokens)
        order = np.argsort(keys)
        is_new = differs_from_previous(keys[order])
        bigram_ids = np.empty(len(tokens), np.int32)
        bigram_ids[order] = np.cumsum(is_new, dtype=np.int32) - 1
        word_ids, bigram_ends = word_ids.astype(np.int32), order[np.flatnonzero(is_new)]
        context, word = (
            word_ids[positions].astype(np.int64)
            for positions in (bigram_ends - 1, bigram_ends)
        )
        return cls(words, context, word, bigram_ids, token_counts)


def _request_bigram_counts(rows: pa.Table, num_shards: int) -> pa.Table:
    tokens, token_counts = _tokenize(rows)
    flagged_keys = np.sort(
        _hash_bigrams(np.roll(tokens, 1), tokens)
        | np.repeat(rows["training"].to_numpy(), token_counts)
    )
    in_training = flagged_keys & 1
    keys = flagged_keys - in_training
    starts = np.flatnonzero(differs_from_previous(keys))
    counts = sum_segments(in_training.view(np.int64), np.append(starts, len(keys)))
    return parcels.build_requests(
        rows["block"][0].as_py(), keys[starts], counts[:, None], num_shards
    )


def _build_bigram_state(rows: pa.Table, replies: pa.Table) -> pa.Table:
    """Build a block's sampler state: counts at one table per owned bigram, and the bigrams that can have more."""
    block = _BigramBlock.of(rows)
    words = block.words
    context = block.context
    word = block.word
    (customers,), is_owned = parcels.read_replies(replies, len(word))
    owned_bigrams = np.flatnonzero(is_owned & (customers > 0))
    context = context[owned_bigrams]
    word = word[owned_bigrams]
    customers = customers[owned_bigrams]
    fixed_counts = [
        _scatter_add(word, customers, len(words)),
        _scatter_add(context, 1, len(words)),
        _scatter_add(word, 1, len(words)),
    ]
    repeated = np.column_stack([context, word, customers])[customers > 1]
    return pa.table(
        {
            "block": rows["block"][:1],
            "words": [words.tobytes()],
            "fixed": parcels.encode_varints(
                np.column_stack(fixed_counts), np.array([0, len(words)])
            ),
            "dishes": parcels.encode_varints(repeated, np.array([0, len(repeated)])),
        }
    )


def _sample_block_seating(
    state: pa.Table,
    num_shards: int,
    sweep: _GibbsSweep | None = None,
    replies: pa.Table | None = None,
) -> pa.Table:
    """Resample a block's bigram table counts and emit per-word counts. Without ``sweep``, use one table per bigram."""
    words = np.frombuffer(state["words"][0].as_py(), np.uint64)
    sums = parcels.decode_varints(state["fixed"]).reshape(len(words), -1)
    if sweep:
        context, word, customers = (
            parcels.decode_varints(state["dishes"]).reshape(-1, 3).T
        )
        counts = _SeatingCounts(*parcels.read_replies(replies, len(words))[0])
        extra_tables = sweep.reseat_pairs(words, counts, context, word, customers) - 1
        sums[:, 1] += _scatter_add(context, extra_tables, len(words))
        sums[:, 2] += _scatter_add(word, extra_tables, len(words))
    return parcels.build_requests(state["block"][0].as_py(), words, sums, num_shards)


def _score_block(
    rows: pa.Table, replies: pa.Table, sweeps: Sequence[_GibbsSweep]
) -> pa.Table:
    block = _BigramBlock.of(rows)
    contexts = sweeps[0].model.contexts
    words = block.words
    context = block.context
    word = block.word
    (customers,), _ = parcels.read_replies(
        replies.filter(pc.field("sweep").is_null()), len(word)
    )
    repeated = np.flatnonzero(customers > 1)
    repeated_bigrams = context[repeated], word[repeated], customers[repeated]

    def read_counts(sweep: _GibbsSweep) -> _SeatingCounts:
        return _SeatingCounts(
            *parcels.read_replies(
                replies.filter(pc.field("sweep") == sweep.number), len(words)
            )[0]
        )

    counts = read_counts(sweeps[0])
    table_samples = []
    backoff_sum = np.zeros(len(word))
    for previous_sweep, sweep in zip(sweeps, sweeps[1:]):
        # Recompute the samples that the owning blocks drew in this sweep, which is cheaper than fetching them.
        table_samples.append(
            previous_sweep.reseat_pairs(words, counts, *repeated_bigrams)
        )
        counts = read_counts(sweep)
        backoff_weights = contexts.parent_share(counts.context_tables, counts.tokens)
        backoff_sum += (
            backoff_weights[context] * sweep.parent_probabilities(counts)[word]
        )
    mean_tables = np.minimum(customers, 1.0)
    mean_tables[repeated] = sum(table_samples) / len(table_samples)
    predictive_probs = contexts.own_share(
        customers, mean_tables, counts.tokens[context]
    ) + backoff_sum / len(table_samples)

    def sum_per_text(bigram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            bigram_values[block.pair_of_token],
            lengths_to_offsets(block.token_counts)[:-1],
        )

    unigram_probs = (counts.tokens + 0.5) / (
        sweeps[0].totals.tokens + 0.5 * (sweeps[0].vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "training": rows["training"],
            "n_tokens": block.token_counts,
            "n_known": sum_per_text(np.minimum(counts.tokens, 1)[word]),
            "base_score": sum_per_text(np.log10(unigram_probs)[word]),
            "score": sum_per_text(np.log10(predictive_probs)),
        }
    )


def _scatter_add(
    indices: np.ndarray, values: np.ndarray | int, size: int
) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums
