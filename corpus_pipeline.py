"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopledger.llm import stages
from hoopledger.llm.staging import prompt_shuffle_cleanup
from hoopledger.scratch import scratch_scope
from hoopledger.sources.parquet import read_table
from hoopledger.workspace import Workspace

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_duplicates),
    ("near_dedup", stages.drop_near_duplicates),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the segments of the packed sequences.

    Each stage's output is written as Parquet under its name in ``out_dir`` and read back as the next stage's input.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark), prompt_shuffle_cleanup(spark):
            docs = workspace.write(stage(spark, docs, sf_dir), name)
    return docs
