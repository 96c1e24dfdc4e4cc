"""Column expressions and deduplication helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate``, but is only equivalent on ASCII input.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", greatest: str = "text"
) -> DataFrame:
    """Drop rows with a null id, and for each id keep the row with the largest value in the ``greatest`` column.

    Ids are counted first to avoid shuffling full rows when there are no duplicates.
    """
    valid_df = df.filter(F.col(id_column).isNotNull())
    if valid_df.groupBy(id_column).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    struct_df = valid_df.select(id_column, greatest, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(greatest, F.to_json("row")))
    return struct_df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` deduplicated by id. Null ids are dropped and null texts become empty strings."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )
