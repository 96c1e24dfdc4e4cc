"""Jobs that run each corpus operator with its production settings on the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.llm import stages
from hoopledger.llm.block_search import quantize, top_k_search
from hoopledger.llm.documents import lower_ascii, deduplicate_by_id, get_texts_by_id
from hoopledger.llm.exact_duplicates import find_exact_duplicates
from hoopledger.llm.language_model import score_texts
from hoopledger.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from hoopledger.llm.personal_data import RECOGNISERS, find_personal_data
from hoopledger.llm.repeated_spans import remove_repeated_spans
from hoopledger.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from hoopledger.operators.joins import null_safe_join
from hoopledger.sources.parquet import read_table

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the words in its URL if no rule matches."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that already appeared in an earlier document or earlier in the same text."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest of strictly recognised PII, along with all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    kinds = [recogniser.kind for recogniser in RECOGNISERS]
    span = F.struct(
        F.array_position(F.lit(kinds), F.col("kind")).alias("place"),
        "start",
        "end",
        "kind",
        "recognised",
    )
    spans_by_doc = (
        find_personal_data(docs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("found"))
    )
    spans = F.coalesce("found", F.array())
    recognised = F.filter(spans, lambda span: span.recognised)

    def count_recognised(kind: str) -> Column:
        return (
            F.size(F.filter(recognised, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *map(count_recognised, kinds),
            F.sha2(format_spans(recognised), 256).alias("base_sha256"),
            format_spans(spans).alias("spans"),
        )
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep and a digest of its ASCII-lowercased text."""
    texts = get_texts_by_id(read_table(spark, data_dir, "documents"))
    digests = texts.select(
        "doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(texts).join(digests, "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of every fiftieth embedding, after quantizing to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors, queries=vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = stages.build_training_mix(read_table(spark, data_dir, "documents"))
    documents = mix.documents.withColumn("source", F.get("sources", 0))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return null_safe_join(documents, mix.sources, ["source"]).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 2,048 words and return the position of each chunk."""
    return stages.pack(spark, read_table(spark, data_dir, "documents"), data_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the texts and their labels from training."""
    docs = deduplicate_by_id(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(0)
    model = stages.train_toxicity_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= stages.TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability and perplexity, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (~_in_fold(1)).alias("training")
    )
    return (
        score_texts(docs)
        .withColumn("training", ~F.col("training"))
        .withColumnRenamed("training", "held_out")
    )


def _in_fold(fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == fold
