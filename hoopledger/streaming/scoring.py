"""Score streaming season statistics with the saved salary model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning, views
from hoopledger.analytics.views import STINT_KEY
from hoopledger.functions.measures import overpay_amount
from hoopledger.functions.nulls import all_not_null
from hoopledger.models.salary import (
    BOOSTED_MODEL_NAME,
    PREDICTION_COLUMN,
    REQUIRED_FEATURES,
)
from hoopledger.models.store import Model
from hoopledger.plans import inputs
from hoopledger.plans.salary_models import SalaryModels
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.layouts import ROW_INDEX, SALARIES, SEASON_STATS
from hoopledger.streaming.feeds import SEASON_STATS_FEED, run_stream
from hoopledger.workspace import Workspace


def deduplicate_stints(raw_stats_df: DataFrame) -> DataFrame:
    """Keep the earliest valid row per non-null stint key, as an aggregation that a stream can update with late data."""
    valid_df = cleaning.typed(raw_stats_df, SEASON_STATS).filter(
        cleaning.is_valid_row(SEASON_STATS) & all_not_null(*STINT_KEY)
    )
    non_key_struct = F.struct(
        *[name for name in valid_df.columns if name not in STINT_KEY]
    )
    return (
        valid_df.groupBy(*STINT_KEY)
        .agg(F.min_by(non_key_struct, ROW_INDEX).alias("row"))
        .select(*STINT_KEY, "row.*")
    )


def score_stints(stats_df: DataFrame, salaries: DataFrame, model: Model) -> DataFrame:
    """Predict salaries for regular stints with all required features, and compare with actual salaries where known."""
    scorable_df = views.get_regular_stints(stats_df).filter(
        all_not_null(*REQUIRED_FEATURES)
    )
    return (
        model.predict(scorable_df, PREDICTION_COLUMN)
        .join(salaries, list(SALARIES.key), "left")
        .select(
            *STINT_KEY,
            F.col("salary_inflation_adj").alias("actual_salary"),
            PREDICTION_COLUMN,
        )
        .withColumn(
            "overpay_amount",
            overpay_amount(F.col("actual_salary"), F.col(PREDICTION_COLUMN)),
        )
    )


def stream_salary_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of predicted salaries for incoming stints, including those with no known salary.

    The boosted model and the salaries are loaded once, before the stream starts.
    """
    workspace = Workspace(spark, out_dir)
    table_name = "live_salary_scores"
    model = SalaryModels(spark, data_dir, workspace.root).get(BOOSTED_MODEL_NAME)
    salaries_df = write_scratch_table(inputs.salaries(spark, data_dir))
    empty_scores_df = score_stints(
        deduplicate_stints(SEASON_STATS_FEED.no_rows(spark)), salaries_df, model
    )
    scores_table = workspace.table(table_name, empty_scores_df, STINT_KEY)

    def upsert_scores(updated_stints_df: DataFrame) -> None:
        scores_table.upsert(
            score_stints(updated_stints_df, salaries_df, model),
            keys=updated_stints_df.select(*STINT_KEY),
        )

    run_stream(
        deduplicate_stints(SEASON_STATS_FEED.read(spark, data_dir)),
        "update",
        upsert_scores,
        workspace,
        table_name,
        every,
    )
    return scores_table.read()
