"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), in pure Spark SQL.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the ``name`` column).
Adjacent ids are paired and assigned new ids in the same way, halving each text until a single id represents it. Hashes
are used only for partitioning, never for equality, so different texts cannot end up with the same id.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.llm.documents import lower_ascii, get_texts_by_id
from hoopledger.llm.staging import staged
from hoopledger.operators.joins import salted_join, union_all
from hoopledger.scratch import write_scratch_table

BLOCK_CHARS = 1024

# Contents are sorted in this many independent runs. A content id encodes the rank in its run, the run and the level.
_SORT_RUNS = 1 << 24
_MAX_LEVELS = 32

# To limit skew, up to this many contents that are frequent in a sample get their ids from a broadcast join. Any other
# content has under roughly 1/_MAX_FREQUENT of the rows. Sampling affects load balancing, not the duplicate groups.
_MAX_FREQUENT = 4096
_INVERSE_SAMPLE_RATE = 50
_MIN_SAMPLED_COPIES = 4


@staged
def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents with identical text after ASCII lowercasing, marking each group's largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document. Null and empty texts form one
    group. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    text_ids = assign_text_ids(
        get_texts_by_id(docs).withColumn("text", lower_ascii(F.col("text"))),
        block_chars,
    )
    groups = text_ids.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = write_scratch_table(groups.filter(F.col("group_size") > 1))
    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_join(
        text_ids, duplicate_groups, ["identity"], "group_size", "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def assign_text_ids(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Assign each unique ``doc_id`` an integer ``identity``, which documents share if and only if ``text`` is equal.

    The texts are shuffled once. Later levels shuffle only integers, and only for texts not yet reduced to a single id.
    """
    parts = _split_into_blocks(texts, block_chars)
    finished = []
    for level in count():
        content_ids = write_scratch_table(_assign_content_ids(parts, level))
        finished.append(content_ids.filter(F.col("parts") == 1))
        unfinished = content_ids.filter(F.col("parts") > 1)
        if unfinished.isEmpty():
            return union_all(finished).select("doc_id", F.col("name").alias("identity"))
        parts = _pair_adjacent_ids(unfinished)


def _split_into_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    # The regex splits a text in one pass, whereas ``substring`` would rescan from the start for every block.
    # The second alternative gives an empty text one empty block.
    blocks = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{block_chars}}}|\A\z"), 0)
    return texts.select("doc_id", blocks.alias("blocks")).select(
        "doc_id",
        F.size("blocks").alias("parts"),
        F.posexplode_outer("blocks").alias("position", "content"),
    )


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Group each text's ids into consecutive pairs. An unpaired last id is padded with 0, which is never a valid id."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    return content_ids.groupBy(
        "doc_id",
        F.shiftright(F.col("parts") + 1, 1).alias("parts"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.struct(left.alias("left"), F.coalesce(right, F.lit(0)).alias("right")).alias(
            "content"
        )
    )


def _assign_content_ids(parts: DataFrame, level: int) -> DataFrame:
    """Replace each ``content`` with an integer id, ``name``, that is unique to that content across all levels."""
    is_rare = F.col("frequent_rank").isNull()
    # Frequent contents get their id from the broadcast, so null out the content and spread their rows over all runs.
    partition_hash = F.when(is_rare, F.xxhash64("content")).otherwise(
        F.xxhash64("doc_id", "position")
    )
    bucketed = parts.join(
        F.broadcast(_find_frequent_contents(parts)), "content", "left"
    ).withColumns(
        {
            "run": F.pmod(partition_hash, F.lit(_SORT_RUNS)),
            "content": F.when(is_rare, F.col("content")),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("run").orderBy("content")).cast("long")
    )
    id_in_level = F.coalesce(-F.col("frequent_rank"), rank * _SORT_RUNS + F.col("run"))
    return bucketed.select(
        "doc_id", "parts", "position", (id_in_level * _MAX_LEVELS + level).alias("name")
    )


def _find_frequent_contents(parts: DataFrame) -> DataFrame:
    sample = parts.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_INVERSE_SAMPLE_RATE)) == 0
    )
    repeated = (
        sample.groupBy("content").count().filter(F.col("count") >= _MIN_SAMPLED_COPIES)
    )
    most_frequent = repeated.orderBy(F.desc("count"), "content").limit(_MAX_FREQUENT)
    sorted_contents = most_frequent.agg(
        F.sort_array(F.collect_list("content")).alias("contents")
    )
    ranked = sorted_contents.select(F.posexplode("contents").alias("place", "content"))
    return ranked.select("content", (F.col("place") + 1).alias("frequent_rank"))
