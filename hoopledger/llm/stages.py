"""Pipeline stages from raw documents to training sequences. Each takes a session, documents and a data directory.

All stages except :func:`pack` preserve the input columns, regardless of their names. They drop rows with a null id
and deduplicate by id, keeping the row with the maximum text. Null texts are treated as empty but remain null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.llm.documents import lower_ascii, deduplicate_by_id, word_count
from hoopledger.llm.exact_duplicates import find_exact_duplicates
from hoopledger.llm.mixing import Mix, mix_sources, cycle_weights
from hoopledger.llm.near_duplicates import find_near_duplicates
from hoopledger.llm.packing import pack_documents
from hoopledger.llm.toxicity import ToxicityModel, fit_toxicity
from hoopledger.sources.parquet import read_table

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
# About 100 MB as a hash table.
MAX_BROADCAST_DECISIONS = 2_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and the ``labels`` table, then drop the documents it scores as toxic."""
    docs = deduplicate_by_id(docs)
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected_docs(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents that share at least 80% of their five-word shingles and keep the smallest id per cluster."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected_docs(docs, find_near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents, emitting zero to three copies of each as determined by :func:`build_training_mix`."""
    docs = deduplicate_by_id(docs)
    copy_counts = _broadcast_if_small(
        build_training_mix(docs)
        .documents.filter(F.col("copies") > 0)
        .select("doc_id", "copies")
    )
    docs_with_counts = docs.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts, "doc_id"
    )
    return docs_with_counts.select(F.inline(F.array_repeat("row", F.col("copies"))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 2,048-word sequences, each with no duplicate texts and at most four sources."""
    text = F.col("text")
    cluster = F.xxhash64(lower_ascii(text))
    return pack_documents(
        docs.select(
            "doc_id", "source", cluster.alias("cluster"), word_count(text).alias("size")
        )
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with documents labelled ``toxic`` as positives. Clean labels are only used to estimate the class prior."""
    is_toxic = F.col("toxic") == 1
    (prior,) = labels.agg(F.avg(is_toxic.cast("int"))).first()
    return fit_toxicity(docs, labels.filter(is_toxic), prior or 0.0)


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix with the same word count as the corpus, cycling through :data:`SOURCE_WEIGHTS` to weight sources."""
    doc_sizes = docs.select(
        "doc_id",
        F.array("source").alias("sources"),
        word_count(F.col("text")).alias("size"),
    )
    return mix_sources(doc_sizes, cycle_weights(*SOURCE_WEIGHTS))


def _drop_rejected_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return docs.join(
        _broadcast_if_small(decisions.filter(~F.col("kept")).select("doc_id")),
        "doc_id",
        "anti",
    ).to(docs.schema)


def _broadcast_if_small(decisions: DataFrame) -> DataFrame:
    """Broadcast a materialized table of one or two integer columns if it is small, to avoid shuffling the texts."""
    return (
        F.broadcast(decisions)
        if decisions.count() <= MAX_BROADCAST_DECISIONS
        else decisions
    )
