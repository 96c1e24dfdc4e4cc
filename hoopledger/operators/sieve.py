"""Bloom filter splits that isolate the few rows affected by a join or window, so the rest can skip the shuffle.

The relevant keys are inserted into a Bloom filter, which is broadcast as pages of 64-bit words. It grows with the
number of keys, up to about 45 MB. Every row with a matching key becomes a candidate (``suspects``), along with some
false positives: about 1% at twenty million keys, and more beyond that. Candidates therefore still need the exact join
or window. Rows with equal keys always end up on the same side of the split, and null is treated as a key value.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.scratch import write_scratch_table

_PAGE_SQL = "_hash & 65535"
_SLOT_SQL = "tinyint(shiftright(_hash, 16) & 63)"
# A higher-order function also breaks whole-stage codegen here; fused with later steps, the method is too large to compile.
_BIT_MASK_SQL = "aggregate(array(22, 28, 34, 40), 0L, (_set, _at) -> _set | shiftleft(1L, int(shiftright(_hash, _at) & 63)))"
_WORD_MAP_SQL = "map_from_entries(collect_list(struct(_slot, _word)))"
_MIGHT_CONTAIN_SQL = (
    f"(({_BIT_MASK_SQL}) & ~coalesce(try_element_at(_words, {_SLOT_SQL}), 0L)) = 0"
)


class BloomSplit(NamedTuple):
    """Possible key matches (``suspects``) and definite non-matches (``cleared``). Each rescans the input."""

    suspects: DataFrame
    cleared: DataFrame


def bloom_split(df: DataFrame, keys_df: DataFrame) -> BloomSplit:
    """Split ``df`` by whether each row may match a row of ``keys_df`` on all columns of ``keys_df``."""
    cast_keys = [
        F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns
    ]
    return bloom_split_by_hashes(
        df, keys_df.columns, keys_df.select(F.xxhash64(*cast_keys).alias("_hash"))
    )


def bloom_split_duplicates(df: DataFrame, keys: Sequence[Column | str]) -> BloomSplit:
    """Split ``df`` by whether each row's key may be duplicated. Only the key hashes are shuffled."""
    return bloom_split_by_hashes(df, keys, find_duplicate_hashes(df, keys))


def bloom_split_shared_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[BloomSplit, BloomSplit]:
    """Split two large tables by whether each row's key may occur in both.

    All key hashes are shuffled, and only the shared ones are inserted, since either table alone could saturate the
    filter. A key duplicated within one table also counts as shared.
    """
    cast_keys = [F.col(name).try_cast(left.schema[name].dataType) for name in keys]
    shared_hashes = write_scratch_table(
        find_duplicate_hashes(left.select(*keys).union(right.select(*cast_keys)), keys)
    )
    return bloom_split_by_hashes(left, keys, shared_hashes), bloom_split_by_hashes(
        right, cast_keys, shared_hashes
    )


def find_duplicate_hashes(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the hashes of ``keys`` that occur more than once, with their ``count``."""
    return df.groupBy(F.xxhash64(*keys).alias("_hash")).count().filter("count > 1")


def bloom_split_by_hashes(
    df: DataFrame, keys: Sequence[Column | str], hashes: DataFrame
) -> BloomSplit:
    """Split ``df`` by whether each key hash may be in ``hashes``, formatted as by :func:`find_duplicate_hashes`."""
    pages = (
        hashes.groupBy(F.expr(f"{_PAGE_SQL} AS _page"), F.expr(f"{_SLOT_SQL} AS _slot"))
        .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _word"))
        .repartition("_page")
        .groupBy("_page")
        .agg(F.expr(f"{_WORD_MAP_SQL} AS _words"))
    )
    joined = df.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(pages), F.expr(f"_page = ({_PAGE_SQL})"), "left"
    )
    return BloomSplit(
        *[
            joined.filter(predicate).drop("_hash", "_page", "_words")
            for predicate in (_MIGHT_CONTAIN_SQL, f"NOT ({_MIGHT_CONTAIN_SQL})")
        ]
    )


def build_bloom_split_sql(
    relation: str, keys_relation: str, keys: Sequence[str]
) -> str:
    """Build :func:`bloom_split` as view SQL: ``relation``, with ``_suspect`` set if ``keys_relation`` may have the key."""
    hash_sql = f"xxhash64({', '.join(keys)}) AS _hash"
    # Grouping by expressions can give copies of this subquery different plans, so each would build its own filter.
    entries_sql = f"SELECT {_PAGE_SQL} AS _page, {_SLOT_SQL} AS _slot, {_BIT_MASK_SQL} AS _bits FROM (SELECT {hash_sql} FROM {keys_relation})"
    return f"""
        SELECT /*+ BROADCAST(pages) */ hashed.*, {_MIGHT_CONTAIN_SQL} AS _suspect
        FROM (SELECT *, {hash_sql} FROM {relation}) AS hashed
        LEFT JOIN (
            SELECT _page, {_WORD_MAP_SQL} AS _words
            FROM (
                SELECT /*+ REPARTITION(_page) */ _page, _slot, bit_or(_bits) AS _word
                FROM ({entries_sql})
                GROUP BY ALL
            )
            GROUP BY _page
        ) AS pages ON _page = ({_PAGE_SQL})
    """
