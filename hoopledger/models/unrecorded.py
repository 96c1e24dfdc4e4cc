"""Imputation of statistics that were not recorded in early seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics.views import PLAYER_SEASON_KEY
from hoopledger.functions.nulls import all_not_null
from hoopledger.models.examples import Examples, repartition_deterministically
from hoopledger.models.linear import LinearModel, fit_linear
from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.scratch import materialize, write_scratch_table
from hoopledger.session import run_concurrently
from hoopledger.sources.layouts import BOX_SCORES

IMPUTED_STATS = ("off_rebounds", "steals", "blocks", "turnovers")
# Statistics available in every era. Defensive rebounds would determine offensive ones, but are null whenever those are.
ALWAYS_RECORDED_STATS = (
    "points",
    "rebounds",
    "assists",
    "fg_attempted",
    "ft_attempted",
    "personal_fouls",
)

# Shrink player rates toward the league average, using a prior of this many minutes of average play.
_PRIOR_MINUTES = 200
# Upper bound for single-game values: larger counts are set to null, and minutes are capped.
_MAX_PLAUSIBLE_VALUE = 100


def impute_unrecorded_stats(box_scores: DataFrame) -> DataFrame:
    """Return each row's recorded statistics with an ``est_`` column for each, null only if there is no training data.

    One linear model per statistic uses the row's other statistics and their expected values, given the player's season
    rates and minutes played. Models are trained on even seasons, leaving odd seasons for validation.
    """
    df = _with_features(box_scores)
    features = [
        "minutes",
        *ALWAYS_RECORDED_STATS,
        *[f"usual_{stat}" for stat in ALWAYS_RECORDED_STATS],
    ]
    even_seasons_df = df.filter(
        (F.col("season") % 2 == 0) & F.coalesce(*IMPUTED_STATS).isNotNull()
    )
    # Repartition once and reuse the result for all four fits.
    training_df = materialize(
        repartition_deterministically(
            even_seasons_df, BOX_SCORES.key, even_seasons_df.count()
        ).select(*features, *IMPUTED_STATS)
    )

    def fit_stat_model(stat: str) -> LinearModel:
        return fit_linear(
            Examples.prepare(
                training_df.filter(all_not_null(stat)), None, features, stat
            )
        )

    for stat, model in zip(
        IMPUTED_STATS,
        run_concurrently(box_scores.sparkSession, fit_stat_model, IMPUTED_STATS),
    ):
        output_col = f"est_{stat}"
        if model.training_rows:
            df = model.predict(df, output_col).withColumn(
                output_col, F.round(F.greatest(output_col, F.lit(0.0)), 4)
            )
        else:
            df = df.withColumn(output_col, F.lit(None).cast("double"))
    return df.select(
        "player_name",
        "game_id",
        "season",
        *IMPUTED_STATS,
        *[f"est_{stat}" for stat in IMPUTED_STATS],
    )


def _with_features(box_scores: DataFrame) -> DataFrame:
    valid_stat_exprs = [
        f"if({stat} BETWEEN 0 AND {_MAX_PLAUSIBLE_VALUE}, {stat}, NULL) AS {stat}"
        for stat in ALWAYS_RECORDED_STATS
    ]
    minutes_expr = f"least(minutes, {_MAX_PLAUSIBLE_VALUE}) AS minutes"
    box_scores = write_scratch_table(
        box_scores.selectExpr(
            "game_id",
            *PLAYER_SEASON_KEY,
            *IMPUTED_STATS,
            minutes_expr,
            *valid_stat_exprs,
        )
    )

    def recorded_minutes_sql(stat: str) -> str:
        return f"sum(if({stat} IS NULL, 0, rint(minutes * 60))) / 60"

    league_rates = box_scores.selectExpr(
        *[
            f"coalesce(try_divide(sum({s}), {recorded_minutes_sql(s)}), 0) AS {s}"
            for s in ALWAYS_RECORDED_STATS
        ]
    )
    league_rates = league_rates.first().asDict()
    rate_exprs = [
        F.expr(
            f"(sum({stat}) + {rate * _PRIOR_MINUTES!r}D) / ({recorded_minutes_sql(stat)} + {_PRIOR_MINUTES}) AS rate_{stat}"
        )
        for stat, rate in league_rates.items()
    ]
    expected_stats = {
        f"usual_{stat}": F.expr(f"minutes * coalesce(rate_{stat}, {rate!r}D)")
        for stat, rate in league_rates.items()
    }
    # Persist the rates rather than their products with minutes: rates repeat across rows, so they compress well.
    with_rates_df = write_scratch_table(
        box_scores.join(
            prepare_skew_join_lookup(
                box_scores.groupBy(*PLAYER_SEASON_KEY).agg(*rate_exprs)
            ),
            PLAYER_SEASON_KEY,
            "left",
        )
    )
    return (
        with_rates_df.withColumns(expected_stats)
        .withColumns(
            {stat: F.coalesce(stat, f"usual_{stat}") for stat in ALWAYS_RECORDED_STATS}
        )
        .drop(*[f"rate_{stat}" for stat in ALWAYS_RECORDED_STATS])
    )
