"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.crosscheck import build_job_statement
from hoopledger.sources.frames import create_local_df
from tests.support import assert_same_rows

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "count",
        "row",
        "score",
        "kept",
        "size",
        "copies",
        "cluster",
        "component",
        "block",
        "key",
        "kind",
        "start",
    ),
    *(
        "sources",
        "training",
        "host",
        "rule",
        "verdict",
        "rank",
        "shard",
        "repeats",
        "a.b",
        "with space",
    ),
)

# Null, empty and blank texts, a null id, a duplicate row, and one id with two different texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (None, "no id"),
    (-4, "Said twice"),
    (-4, "Said twice"),
    (-5, "a lesser text"),
    (-5, "the greater text"),
]


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ],
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def index_by_first_column(df: DataFrame) -> Mapping:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def assert_matches_reference_sql(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.execute(build_job_statement(job_name))
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df.collect(), expected.fetchall())
