"""Test the pipeline end to end, and every job on empty tables. The toxic words are made up for the tests."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from hoopledger import cli
from hoopledger.llm import jobs, stages
from hoopledger.llm.staging import SHUFFLE_CLEANUP_SETTING
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.parquet import write_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    with_clashing_columns,
    words_of,
)
from tests.support import get_executed_plan, settings

SCHEMAS = {
    "documents": "text string, doc_id long, source string",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_table(
            with_clashing_columns(create_local_df(spark, tables.get(name, []), schema)),
            str(data_dir),
            name,
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_rows"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: make_random_text(doc_id, 200) + " grobnik flarb" * (doc_id >= 80)
        for doc_id in range(100)
    }
    texts |= {
        100: texts[0].upper(),
        101: texts[1] + " and more",
        102: make_random_text(102, 5000),
    }
    rows = [
        (text, doc_id, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    labels = [(doc_id, int(doc_id >= 80)) for doc_id in range(0, 100, 2)] + [
        (1, None),
        (None, 0),
    ]
    data_dir = write_tables(spark, tmp_path / "data", documents=rows, labels=labels)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    cleanup_before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)

    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    *filter_outputs, mixed_rows = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    remaining_ids = {*texts, -1, -2, -3, -4, -5}
    for stage_rows, dropped_ids in zip(
        filter_outputs, [range(80, 100), [0, -2], [101]], strict=True
    ):
        remaining_ids -= set(dropped_ids)
        assert sorted(row.doc_id for row in stage_rows) == sorted(remaining_ids)
        assert {row[:3] for row in stage_rows} <= set(rows)

    assert (
        set(mixed_rows) < set(filter_outputs[-1])
        and max(Counter(mixed_rows).values()) == 2
    )
    assert (
        mixed_rows[0].__fields__
        == spark.read.parquet(f"{data_dir}/documents.parquet").columns
    )
    packed_word_counts = Counter(
        piece.doc_id for piece in pieces for _ in range(piece.length)
    )
    assert packed_word_counts == Counter(
        row.doc_id for row in mixed_rows for _ in words_of(row.text)
    )
    assert (
        set(checkpoint_dir.glob("*/*")) <= checkpoints_before
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == cleanup_before
    )


@pytest.mark.parametrize(
    "limit, join", [(1, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_broadcasts_decisions_only_within_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(stages, "MAX_BROADCAST_DECISIONS", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = stages.drop_exact_duplicates(
            spark, documents(spark, enumerate("aAb")), ""
        )
        assert join in get_executed_plan(deduplicated_df) and sorted(
            row.doc_id for row in deduplicated_df.collect()
        ) == [1, 2]


@pytest.mark.parametrize(
    "job", [*cli.discover_jobs([jobs]).values(), corpus_pipeline.run]
)
def test_returns_empty_result_for_empty_tables(spark, no_rows_dir, job):
    assert job(spark, no_rows_dir).collect() == []
