"""Point-in-time forecasts of next-season scoring and game outcomes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics.teams import unpivot_game_sides
from hoopledger.analytics.views import PLAYER_SEASON_KEY, REGULAR_MIN_GAMES
from hoopledger.functions.nulls import all_not_null
from hoopledger.functions.rounding import stable_mean_sql
from hoopledger.models.examples import Examples
from hoopledger.models.linear import fit_linear
from hoopledger.scratch import materialize

FIRST_FORECAST_SEASON = 2015

_SCORING_FEATURES = ("ppg", "career_ppg", "mpg", "shots")
_FORM_FEATURES = ("margin_form", "result_form", "last_season_form")
# Smooth team form with a prior of this many neutral games, so that small samples do not produce extreme values.
_PRIOR_GAMES = 6
# Larger margins add little signal and often just indicate missing box score rows.
_MARGIN_CAP = 30
_MIN_PROBABILITY = 1e-4


def forecast_next_season_scoring(
    box_scores: DataFrame, start_season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    """Forecast next season's points per game for each player-season with enough games, from ``start_season`` on.

    The linear model combines season and career-to-date statistics. It is trained only on outcomes up to
    ``start_season``, and falls back to the season's average if there is no training data.
    """
    # One row per player and season, so the number of seasons bounds the window partition size.
    career_window = Window.partitionBy("player_name").orderBy("season")
    is_regular = F.col("games") >= REGULAR_MIN_GAMES
    is_regular_next_season = F.lead(is_regular).over(career_window) & (
        F.lead("season").over(career_window) - 1 == F.col("season")
    )
    seasons_df = materialize(
        box_scores.filter(all_not_null(*PLAYER_SEASON_KEY, "points"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            F.sum("points").alias("points"),
            F.avg("points").alias("ppg"),
            F.expr(stable_mean_sql("minutes")).alias("mpg"),
            F.avg("fg_attempted").alias("shots"),
        )
        .withColumn(
            "career_ppg",
            F.sum("points").over(career_window) / F.sum("games").over(career_window),
        )
        .withColumn(
            "next_ppg",
            F.when(is_regular_next_season, F.lead("ppg").over(career_window)),
        )
        .filter(is_regular)
    )
    training_df = seasons_df.filter(
        (F.col("season") < start_season) & all_not_null("next_ppg")
    )
    model = fit_linear(
        Examples.prepare(training_df, PLAYER_SEASON_KEY, _SCORING_FEATURES, "next_ppg")
    )
    inference_df = seasons_df.filter(F.col("season") >= start_season)
    if model.training_rows:
        forecast_df = model.predict(inference_df, "forecast_ppg")
    else:
        forecast_df = inference_df.withColumn("forecast_ppg", F.col("ppg"))
    return forecast_df.select(*PLAYER_SEASON_KEY, "ppg", "next_ppg", "forecast_ppg")


def predict_home_win_probabilities(
    games: DataFrame, start_season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    """Predict home win probabilities from ``start_season`` on, by logistic regression on the difference in form.

    The model is trained on the seasons before ``start_season``. Without training data, every probability is 0.5.
    """
    completed_df = materialize(
        games.filter(all_not_null("season", "game_date", "home_won"))
    )
    form_df = materialize(_compute_pregame_form(completed_df))
    matchups_df = completed_df
    for side in ("home", "away"):
        side_form_df = form_df.toDF(f"{side}_team", "season", "game_date", side)
        matchups_df = matchups_df.join(
            side_form_df, [f"{side}_team", "season", "game_date"]
        )
    form_diffs = {
        name: F.col("home")[name] - F.col("away")[name] for name in _FORM_FEATURES
    }
    matchups_df = materialize(matchups_df.withColumns(form_diffs).drop("home", "away"))

    examples = Examples.prepare(
        matchups_df.filter(F.col("season") < start_season),
        ["game_id"],
        _FORM_FEATURES,
        "home_won",
    )
    inference_df = matchups_df.filter(F.col("season") >= start_season)
    if examples.label_deviation:
        model = LogisticRegression(regParam=1 / examples.count, tol=1e-5).fit(
            examples.frame
        )
        # Score with a column expression: the model references its session, which cannot always be serialised to tasks.
        terms = [
            weight * F.col(name)
            for name, weight in zip(
                _FORM_FEATURES, model.coefficients.toArray().tolist()
            )
        ]
        probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    else:
        probability = F.lit(
            (examples.label_mean * examples.count + 1) / (examples.count + 2)
        )
    clipped_probability = F.greatest(
        F.lit(_MIN_PROBABILITY), F.least(F.lit(1 - _MIN_PROBABILITY), probability)
    )
    game_cols = ("game_id", "season", "game_date", "home_team", "away_team", "home_won")
    return inference_df.select(
        *game_cols, clipped_probability.alias("home_win_probability")
    )


def _compute_pregame_form(games: DataFrame) -> DataFrame:
    """Return ``team, season, game_date`` and a struct of form features computed from strictly earlier dates."""
    clipped_margin = F.greatest(
        F.lit(-_MARGIN_CAP), F.least(F.lit(_MARGIN_CAP), "margin")
    )
    daily_df = (
        unpivot_game_sides(games, "season", "game_date")
        .groupBy("team", "season", "game_date")
        .agg(
            F.count("*").alias("games"),
            F.sum(clipped_margin).alias("margin"),
            F.sum(F.when(F.col("won"), 1).otherwise(-1)).alias("net_wins"),
        )
    )
    # One row per team and day, so the number of game dates bounds the window partition size.
    season_window = Window.partitionBy("team", "season").orderBy(
        F.unix_date("game_date")
    )
    preceding_window = season_window.rangeBetween(Window.unboundedPreceding, -1)
    # Copy each daily row into the following season to supply the previous-season totals.
    previous_season_df = daily_df.select(
        "team",
        F.try_add("season", F.lit(1)).alias("season"),
        "game_date",
        F.col("games").alias("old_games"),
        F.col("margin").alias("old_margin"),
    )
    totals = {
        name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in ("games", "margin", "net_wins", "old_games", "old_margin")
    }
    smoothed_games = totals["games"] + _PRIOR_GAMES
    form = F.struct(
        (totals["margin"] / smoothed_games).alias("margin_form"),
        (totals["net_wins"] / smoothed_games).alias("result_form"),
        (
            totals["old_margin"]
            / (totals["old_games"] + _PRIOR_GAMES)
            * _PRIOR_GAMES
            / smoothed_games
        ).alias("last_season_form"),
    )
    form_df = daily_df.unionByName(
        previous_season_df, allowMissingColumns=True
    ).withColumn("form", form)
    return form_df.filter(all_not_null("games")).select(
        "team", "season", "game_date", "form"
    )
