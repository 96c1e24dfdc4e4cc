"""Cluster near-duplicates using LSH banding of HyperMinHash sketches, verifying every link on the full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Documents that match on a band share a bucket, whose smallest id is its *pivot*. All buckets with the same pivot
   form a *canopy*, so a group of duplicates is processed a few times rather than once per band.
3. Each canopy is partitioned into *cells* of bounded size. A task compares sketches within a cell, verifies candidate
   pairs, and returns only component merges. Already connected pairs are skipped, and no pair is materialised as a row.
4. If a canopy has several cells, documents outside its largest component are compared with all its other cells, so
   no candidate is missed. Documents with too many unique shingles to match anything are pruned first. This leaves few
   to compare, even in a huge group of near-duplicates or of pages generated from one template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.llm import hyperminhash
from hoopledger.llm.documents import get_texts_by_id
from hoopledger.llm.shingles import ShingleSets
from hoopledger.llm.staging import staged
from hoopledger.llm.words import split_batches, encode_utf8
from hoopledger.operators.components import label_components_by_min_node
from hoopledger.operators.joins import prepare_skew_join_lookup, salted_join
from hoopledger.scratch import write_scratch_table

CELL_BYTES = 8 << 20

# Per-document overhead added to the text size, which bounds the number of short documents compared in one cell.
_BASE_WEIGHT = 32 << 10
# A pair is verified unless its estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, weight long, fingerprint binary, registers binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Bands of six registers miss an 80% similar pair about three times in a million. Use fewer for a lower threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6


@staged
def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for every document.

    Words are split on ASCII whitespace, ignoring ASCII case. A text with too few words becomes a single shingle.
    Texts that are null or have no words are never linked. Rows with a null id are dropped, and duplicate ids keep
    the greatest text. ``cell_bytes`` bounds memory per task and does not affect the result.
    """
    texts = get_texts_by_id(docs)
    sketches = write_scratch_table(
        texts.mapInArrow(
            partial(_sketch_batches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    exact_matches = _assign_pivots(
        non_empty.select("doc_id", F.col("fingerprint").alias("key"))
    )
    duplicates = write_scratch_table(
        exact_matches.filter(F.col("doc_id") != F.col("pivot"))
    )

    bands = F.explode(hyperminhash.band_keys(F.col("registers"), similarity.band_rows))
    buckets = non_empty.join(duplicates, "doc_id", "anti").select(
        "doc_id", "weight", bands.alias("key")
    )
    canopies = write_scratch_table(_assign_pivots(buckets).distinct())
    candidates = sketches.select("doc_id", "n_shingles", "registers").join(
        canopies, "doc_id", "semi"
    )
    linker = _CanopyLinker(
        write_scratch_table(candidates.join(texts, "doc_id")), similarity, cell_bytes
    )

    result = sketches.select("doc_id", "n_shingles", F.col("doc_id").alias("component"))
    for merges in (
        duplicates.withColumnsRenamed({"doc_id": "node", "pivot": "component"}),
        *linker.merges(canopies),
    ):
        result = _relabel_components(result, merges)
    return result.withColumnRenamed("component", "component_id").withColumn(
        "kept", F.expr("doc_id = component_id")
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = encode_utf8(batch["text"])
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "weight": [len(text) + _BASE_WEIGHT for text in texts],
                "fingerprint": [row.tobytes() for row in shingle_sets.fingerprints()],
                "registers": [
                    row.tobytes() for row in hyperminhash.build_sketches(shingle_sets)
                ],
            }
        )


def _map_shingles_to_docs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct shingle of a batch with the id of the document containing it, or null if several do."""
    for batch in split_batches(batches):
        shingle_sets = ShingleSets.of(
            encode_utf8(batch["text"]), similarity.shingle_words
        )
        shingles, first_indices, doc_counts = np.unique(
            shingle_sets.hashes, return_index=True, return_counts=True
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), shingle_sets.sizes)[
            first_indices
        ]
        yield pa.record_batch(
            {
                "shingle": shingles.view(np.int64),
                "doc_id": pa.array(doc_ids, mask=doc_counts > 1),
            }
        )


def _assign_pivots(df: DataFrame) -> DataFrame:
    """Return the rows with a duplicate ``key``, replacing the key with ``pivot``, the smallest id in its group."""
    groups = df.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("members")
    )
    duplicate_keys = write_scratch_table(groups.filter(F.col("members") > 1))
    return salted_join(df, duplicate_keys, ["key"], "members", "doc_id").drop(
        "key", "members"
    )


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``component`` that appears as a ``node`` in ``merges`` with the component it was merged into."""
    mapping = merges.select(
        F.col("node").alias("component"), F.col("component").alias("merged_into")
    )
    joined = df.join(mapping, "component", "left").withColumn(
        "component", F.coalesce("merged_into", "component")
    )
    return joined.select(*df.columns)


@dataclass(frozen=True)
class _CanopyLinker:
    """Links near-duplicates within canopies. ``suspects`` holds the sketch and text of every canopy member."""

    suspects: DataFrame
    similarity: SimilarityConfig
    cell_bytes: int

    def merges(self, canopies: DataFrame) -> Iterator[DataFrame]:
        """Yield the document merges within cells, then the merges of the resulting components across cells."""
        num_cells = self._cells_for(F.sum("weight"))
        cell_counts = write_scratch_table(
            canopies.groupBy("pivot").agg(num_cells.alias("cells"))
        )
        members = canopies.withColumn("component", F.col("doc_id"))
        cell_id = _hash_to_slice(F.col("cells"))
        local_merges = self._link(
            _assign_cells(members.join(cell_counts, "pivot"), cell_id, cell_id)
        )
        yield local_merges

        multi_cell = cell_counts.filter(F.col("cells") > 1)
        if not multi_cell.isEmpty():
            labelled = write_scratch_table(
                _relabel_components(
                    members.join(multi_cell, "pivot", "semi"), local_merges
                )
            )
            yield self._link(
                self._across_cells(write_scratch_table(self._linkable(labelled)))
            )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Keep members that could reach the threshold with another, bounding overlap by non-unique shingle counts."""
        texts = self.suspects.select("doc_id", "text").join(members, "doc_id", "semi")
        unique_counts = (
            texts.mapInArrow(
                partial(_map_shingles_to_docs, similarity=self.similarity),
                "shingle long, doc_id long",
            )
            .groupBy("shingle")
            .agg(F.when(F.count("*") == 1, F.min("doc_id")).alias("doc_id"))
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        size = F.col("n_shingles")
        shared = F.col("shared")
        threshold = self.similarity.percent
        sizes = (
            self.suspects.select("doc_id", "n_shingles")
            .join(unique_counts, "doc_id", "left")
            .fillna({"own": 0})
        )
        shingle_stats = write_scratch_table(
            members.join(sizes.withColumn("shared", size - F.col("own")), "doc_id")
        )
        # The collected list has one entry per set size, so its length is bounded by the longest text.
        max_shared_by_size = shingle_stats.groupBy("pivot", size).agg(
            F.max(shared).alias("shared")
        )
        partners = max_shared_by_size.groupBy("pivot").agg(
            F.collect_list(F.struct(size, shared)).alias("partners")
        )

        def can_match(other: Column) -> Column:
            max_overlap = F.least(shared, other.shared)
            return 100 * max_overlap >= threshold * (
                size + other.n_shingles - max_overlap
            )

        linkable = shingle_stats.join(
            prepare_skew_join_lookup(partners), "pivot"
        ).filter(F.exists("partners", can_match))
        return linkable.select(*members.columns)

    def _cells_for(self, weight: Column) -> Column:
        return F.ceil(weight / self.cell_bytes)

    def _across_cells(self, members: DataFrame) -> DataFrame:
        """Slice each canopy's largest component and residual members, and pair each residual slice with every slice."""
        component_weights = members.groupBy("pivot", "component").agg(
            F.sum("weight").alias("weight")
        )
        slice_counts = component_weights.groupBy("pivot").agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            self._cells_for(F.max("weight")).alias("main_slices"),
            self._cells_for(F.sum("weight") - F.max("weight")).alias(
                "straggler_slices"
            ),
        )
        in_main = F.col("component") == F.col("main")
        n_main = F.col("main_slices")
        n_residual = F.col("straggler_slices")
        slice_id = F.when(in_main, n_residual + _hash_to_slice(n_main)).otherwise(
            _hash_to_slice(n_residual)
        )
        n_partners = F.when(in_main, n_residual).otherwise(n_residual + n_main)
        sliced = members.join(
            prepare_skew_join_lookup(slice_counts.filter(n_residual > 0)), "pivot"
        )
        paired = sliced.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )
        return _assign_cells(paired, slice_id, F.col("partner"))

    def _link(self, assignments: DataFrame) -> DataFrame:
        similarity = self.similarity
        cells = assignments.join(self.suspects, "doc_id").groupBy(
            "pivot", "probe_slice", "target_slice"
        )
        links = cells.applyInArrow(
            lambda cell: _link_cell(cell, similarity),
            "component long, merged_into long",
        )
        return write_scratch_table(
            label_components_by_min_node(links, "component", "merged_into")
        )


def _hash_to_slice(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), num_slices)


def _assign_cells(
    members: DataFrame, slice_id: Column, partner_slice_id: Column
) -> DataFrame:
    """Assign each row to the cell for its ``slice_id`` and ``partner_slice_id``, which may be equal."""
    return members.select(
        "doc_id",
        "component",
        "pivot",
        F.least(slice_id, partner_slice_id).alias("probe_slice"),
        F.greatest(slice_id, partner_slice_id).alias("target_slice"),
        (slice_id <= partner_slice_id).alias("is_probe"),
        (slice_id >= partner_slice_id).alias("is_target"),
    )


def _link_cell(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each probe with the targets not yet in its component, and return the component merges."""
    cell, threshold = cell.sort_by("doc_id"), similarity.percent
    sizes, old_labels, is_probe = (
        cell[name].to_numpy() for name in ("n_shingles", "component", "is_probe")
    )
    labels = old_labels.copy()
    is_pending = cell["is_target"].to_numpy().copy()
    registers = np.frombuffer(
        b"".join(cell["registers"].to_pylist()), hyperminhash.REGISTER_DTYPE
    ).reshape(len(cell), -1)
    get_shingle_sets = cache(
        lambda: ShingleSets.of(encode_utf8(cell["text"]), similarity.shingle_words)
    )

    for probe in np.flatnonzero(is_probe):
        is_pending[probe], size = False, sizes[probe]
        has_similar_size = 100 * np.minimum(sizes, size) >= threshold * np.maximum(
            sizes, size
        )
        targets = np.flatnonzero(
            is_pending & (labels != labels[probe]) & has_similar_size
        )
        if len(targets):
            estimates, buckets = hyperminhash.estimate_jaccard(
                registers[probe], size, registers[targets], sizes[targets]
            )
            standard_errors = np.sqrt(threshold * (100 - threshold) / buckets)
            targets = targets[
                100 * estimates >= threshold - _STANDARD_ERRORS * standard_errors
            ]
        if len(targets):
            overlap = get_shingle_sets().overlaps(probe, targets)
            linked = labels[
                np.append(
                    targets[
                        100 * overlap >= threshold * (size + sizes[targets] - overlap)
                    ],
                    probe,
                )
            ]
            labels[np.isin(labels, linked)] = linked.min()

    merges = dict(
        zip(
            old_labels[labels != old_labels].tolist(),
            labels[labels != old_labels].tolist(),
        )
    )
    return pa.table(
        {
            "component": pa.array(merges, pa.int64()),
            "merged_into": pa.array(merges.values(), pa.int64()),
        }
    )
