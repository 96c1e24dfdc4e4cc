"""Tests that validate the salary models against NumPy and holdout data, and their derived outputs against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from hoopledger.analytics.views import STINT_KEY
from hoopledger.models import salary, validation
from hoopledger.models.boosting import BoostingSettings, fit_boosted
from hoopledger.models.examples import Examples
from hoopledger.models.linear import fit_linear
from hoopledger.models.store import ModelStore
from hoopledger.plans import inputs, salary_models
from hoopledger.plans.dashboard import dashboard_extracts
from hoopledger.plans.end_to_end import exports_to_rankings
from hoopledger.sources.frames import create_local_df
from hoopledger.streaming.scoring import stream_salary_scoring
from tests.support import (
    assert_same_rows,
    read_tables,
    collect_rows,
    write_exports,
    write_tables,
)

FEATURES = list(salary.FEATURES)


def to_pandas_by_stint(df) -> pd.DataFrame:
    return df.toPandas().set_index(list(STINT_KEY)).sort_index()


def least_squares_predictions(
    train_pdf: pd.DataFrame, scoring_pdf: pd.DataFrame
) -> np.ndarray:
    def build_design_matrix(pdf):
        return (
            pdf[FEATURES]
            .astype(float)
            .fillna(train_pdf[FEATURES].mean())
            .fillna(0)
            .assign(one=1)
            .to_numpy(float)
        )

    return (
        build_design_matrix(scoring_pdf)
        @ np.linalg.lstsq(
            build_design_matrix(train_pdf), train_pdf["salary"], rcond=None
        )[0]
    )


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def rows(spark, medium_dir):
    return to_pandas_by_stint(salary_models.salary_model_split(spark, medium_dir))


@pytest.fixture(scope="module")
def linear(spark, medium_dir, out_dir):
    return to_pandas_by_stint(
        salary_models.train_linear_salary_model(spark, medium_dir, out_dir)
    )["predicted_salary"]


@pytest.fixture(scope="module")
def boosted(spark, medium_dir, out_dir):
    return to_pandas_by_stint(
        salary_models.train_boosted_salary_model(spark, medium_dir, out_dir)
    )["predicted_salary"]


def test_split_groups_by_player_season_and_holds_out_20_percent(rows):
    holdout_flags = rows.groupby(["player_name", "season"])["held_out"]
    assert holdout_flags.nunique().max() == 1
    assert 0.14 <= holdout_flags.first().mean() <= 0.26
    assert rows[list(salary.REQUIRED_FEATURES)].notna().all(axis=None)


def test_linear_model_matches_least_squares_fit(rows, linear):
    assert_allclose(
        linear, least_squares_predictions(rows[~rows["held_out"]], rows), atol=1
    )


def test_linear_model_handles_null_constant_and_collinear_features(spark, medium_dir):
    degenerate_features = {
        "spg": F.lit(None).cast("double"),
        "bpg": F.lit(0.3),
        "apg": 2 * F.col("rpg"),
    }
    df = (
        salary_models.salary_model_split(spark, medium_dir)
        .withColumns(degenerate_features)
        .checkpoint()
    )
    scored = (
        fit_linear(Examples.prepare(df, STINT_KEY, FEATURES, "salary"))
        .predict(df, "guess")
        .toPandas()
    )
    assert_allclose(scored["guess"], least_squares_predictions(scored, scored), atol=10)


@pytest.mark.parametrize("count", [1, 3])
def test_models_fit_tiny_training_sets(spark, count):
    df = create_local_df(
        spark,
        [(i, i, i * i, 100 + i) for i in range(count)],
        "id int, x int, y int, pay int",
    )
    training_data = Examples.prepare(df, ["id"], ["x", "y"], "pay")
    for model in (
        fit_linear(training_data),
        fit_boosted(training_data, BoostingSettings(stages=1)),
    ):
        assert [
            abs(row.guess - row.pay) <= 1
            for row in model.predict(df, "guess").collect()
        ] == [True] * count


def test_boosting_fits_five_shallow_trees_per_stage_and_handles_empty_subsamples(
    spark, medium_dir, out_dir
):
    trees = (
        salary_models.SalaryModels(spark, medium_dir, out_dir)
        .get(salary.BOOSTED_MODEL_NAME)
        .ensemble.trees
    )
    assert len(trees) == 20 * 5 and max(tree.depth for tree in trees) == 6

    # With one row subsampled at 80%, some of the twenty trees fitted with these seeds get an empty sample.
    df = create_local_df(spark, [(1, 1, 100)], "id int, x int, pay int")
    training_data = Examples.prepare(df, ["id"], ["x"], "pay")
    for seed in range(4):
        assert (
            fit_boosted(training_data, BoostingSettings(seed=seed))
            .predict(df, "guess")
            .first()
            .guess
            == 100
        )


def test_weights_and_contributions_reproduce_predictions(
    spark, medium_dir, out_dir, rows, linear
):
    weights = (
        salary_models.linear_model_weights(spark, medium_dir, out_dir)
        .toPandas()
        .set_index("feature")["weight"]
    )
    imputed = rows[FEATURES].fillna(rows[~rows["held_out"]][FEATURES].mean())
    assert weights.abs().is_monotonic_decreasing
    assert_allclose(
        imputed @ weights[FEATURES] + weights["intercept"], linear, atol=0.01
    )

    contributions = to_pandas_by_stint(
        salary_models.explain_linear_predictions(spark, medium_dir, out_dir)
    ).groupby(list(STINT_KEY))
    assert set(contributions.size()) == {len(FEATURES)}
    assert_allclose(
        contributions["contribution"].sum() + contributions["base_salary"].first(),
        linear,
        atol=0.01,
    )


def test_boosting_beats_linear_on_training_set_and_mean_baseline_on_holdout(
    rows, linear, boosted
):
    actual = rows["salary"]
    held_out = rows["held_out"]
    assert ((actual - boosted)[~held_out] ** 2).mean() < (
        (actual - linear)[~held_out] ** 2
    ).mean()
    assert ((actual - boosted)[held_out] ** 2).mean() < (
        (actual[held_out] - actual[~held_out].mean()) ** 2
    ).mean()


def test_training_is_independent_of_row_order_and_holdout_labels(
    spark, medium_dir, tmp_path, linear, boosted
):
    altered_salary = F.when(F.col("held_out"), 1).otherwise(F.col("salary"))
    df = (
        salary_models.salary_model_split(spark, medium_dir)
        .withColumn("salary", altered_salary)
        .repartition(5, "ppg")
    )
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(KeyError):
        store.load(salary.BOOSTED_MODEL_NAME)
    salary.train(df, store, salary.LINEAR_MODEL_NAME, salary.BOOSTED_MODEL_NAME)
    assert to_pandas_by_stint(salary.score(df, store.load(salary.BOOSTED_MODEL_NAME)))[
        "predicted_salary"
    ].equals(boosted)
    assert_allclose(
        to_pandas_by_stint(salary.score(df, store.load(salary.LINEAR_MODEL_NAME)))[
            "predicted_salary"
        ],
        linear,
    )


def test_metrics_match_numpy(spark, medium_dir, out_dir, rows, linear, boosted):
    expected = []
    for model_name, predictions in (
        ("Linear Regression", linear),
        ("Boosted Trees", boosted),
    ):
        actual = rows["salary"][rows["held_out"]].to_numpy()
        predicted = predictions[rows["held_out"]].to_numpy()
        error = actual - predicted
        log_error = np.log1p(actual) - np.log1p(predicted.clip(0))
        error_metrics = [
            np.mean(abs(error)),
            np.mean(error**2),
            np.mean(log_error**2),
            np.median(abs(error)),
        ]
        scores = [1 - np.mean(error**2) / actual.var(), 1 - error.var() / actual.var()]
        expected.append((model_name, len(actual), *map(float, error_metrics + scores)))
    assert_same_rows(
        collect_rows(salary_models.compare_salary_models(spark, medium_dir, out_dir)),
        expected,
    )


def test_predictions_and_rankings_match_end_to_end_run_from_csv(
    spark, medium_dir, out_dir, tmp_path, boosted
):
    predictions = salary_models.salary_predictions(
        spark, medium_dir, out_dir
    ).toPandas()
    overpay = predictions["actual_salary"] - predictions["predicted_salary"]
    assert sorted(predictions["predicted_salary"]) == sorted(boosted)
    assert predictions["overpay_pct"].is_monotonic_decreasing
    assert_allclose(predictions["overpay_amount"], overpay, rtol=0, atol=0.5)
    assert_allclose(
        predictions["overpay_pct"],
        100 * overpay / predictions["predicted_salary"],
        rtol=0,
        atol=0.05,
    )

    raw_dir = write_exports(tmp_path / "raw", read_tables(medium_dir))
    dirs = raw_dir, str(tmp_path / "processed"), str(tmp_path / "models")
    pipeline_rankings = sorted(
        collect_rows(exports_to_rankings(spark, *dirs, "whole_run"))
    )
    recent_overpay = sorted(
        predictions[predictions["season"] >= 2015]["overpay_amount"]
    )
    for job, amounts in (
        (salary_models.most_overpaid, recent_overpay[::-1]),
        (salary_models.best_value, recent_overpay),
    ):
        ranked = job(spark, medium_dir, out_dir).collect()
        assert [row.overpay_amount for row in ranked] == amounts[:20]
        assert [
            row[2:] for row in pipeline_rankings if row[0] == job.__name__
        ] == ranked
    assert spark.table("whole_run.salary_model_metrics").count() == 2
    assert spark.table("whole_run.salary_model_weights").count() == 12


def test_ranking_breaks_ties_by_remaining_columns(spark):
    tied_rows = [(name, 2015, 5.0) for name in (None, "c", "a", "B")]
    predictions_df = create_local_df(
        spark,
        [*tied_rows, ("old", 2014, 9.0)],
        "player_name string, season int, overpay_amount double",
    )
    ranked = salary.rank_predictions(
        predictions_df, "most_overpaid", length=3
    ).collect()
    assert [row.player_name for row in ranked] == ["B", "a", "c"]


def test_team_overpay_matches_pandas(spark, medium_dir, out_dir, rows, boosted):
    teams = (
        salary_models.team_overpay(spark, medium_dir, out_dir)
        .toPandas()
        .set_index(["season", "team"])
        .sort_index()
    )
    overpay = (rows["salary"] - boosted).groupby(["season", "team"])
    assert_allclose(teams["overpay_total"], overpay.sum())
    assert_allclose(
        teams["overpaid_stints"], overpay.agg(lambda amounts: (amounts > 0).sum())
    )
    assert_allclose(
        teams["overpay_rank"],
        overpay.sum().groupby("season").rank(method="min", ascending=False),
    )


def test_bias_is_measured_on_holdout_set(spark, medium_dir, out_dir, rows, boosted):
    report = salary_models.salary_model_bias(spark, medium_dir, out_dir).toPandas()
    holdout_pdf = rows.assign(overpay=rows["salary"] - boosted)[
        rows["held_out"]
    ].reset_index()
    assert set(report.groupby("segment")["stints"].sum()) == {len(holdout_pdf)}
    for segment, column, bin_width in (
        ("decade", "season", 10),
        ("age", "age", 4),
        ("mpg", "mpg", 10),
    ):
        actual = (
            report[report["segment"] == segment]
            .dropna(subset="band_start")
            .sort_values("band_start")
        )
        expected = (
            holdout_pdf.groupby(holdout_pdf[column] // bin_width * bin_width)["overpay"]
            .agg(["mean", "sem"])
            .reset_index()
        )
        assert_allclose(
            actual[["band_start", "mean_overpay", "standard_error"]], expected
        )


def test_importance_ranks_all_features_with_points_minutes_or_age_first(
    spark, medium_dir, out_dir
):
    ranked = (
        salary_models.boosted_feature_importance(spark, medium_dir, out_dir)
        .toPandas()
        .sort_values("place")
    )
    assert sorted(ranked["feature"]) == sorted(FEATURES)
    assert ranked["importance"].is_monotonic_decreasing and ranked[
        "importance"
    ].sum() == pytest.approx(1)
    assert ranked["feature"].iloc[0] in ("ppg", "mpg", "age")


def test_prediction_intervals_cover_80_percent_of_holdout_and_are_narrower_than_baseline(
    spark, medium_dir, rows
):
    intervals = to_pandas_by_stint(
        salary_models.salary_prediction_intervals(spark, medium_dir)
    )
    held_out = intervals["held_out"]
    width = intervals["high_salary"] - intervals["low_salary"]
    in_interval = intervals["salary"].between(
        intervals["low_salary"], intervals["high_salary"]
    )
    assert (
        intervals.index.equals(rows.index)
        and width.min() >= 0
        and in_interval.equals(intervals["verdict"] == "fair")
    )
    assert in_interval[held_out].mean() == pytest.approx(0.8, abs=0.1)
    assert width[held_out].mean() < np.ptp(
        intervals["salary"][~held_out].quantile([0.1, 0.9])
    )


def test_backtest_matches_refitting_for_each_season(spark, medium_dir, rows):
    stints, expected = rows.reset_index(), []
    for season, test_pdf in stints.groupby("season"):
        train_pdf = stints[stints["season"] < season]
        if len(train_pdf) >= validation.BACKTEST_MIN_ROWS:
            error = test_pdf["salary"] - least_squares_predictions(train_pdf, test_pdf)
            baseline_error = test_pdf["salary"] - train_pdf["salary"].mean()
            error_metrics = (
                error.abs().mean(),
                (error**2).mean() ** 0.5,
                baseline_error.abs().mean(),
            )
            expected.append(
                (int(season), len(train_pdf), len(test_pdf), *map(float, error_metrics))
            )
    assert_same_rows(
        collect_rows(salary_models.salary_model_backtest(spark, medium_dir)),
        expected,
        tolerance=1e-7,
    )


def test_tuning_selects_depth_with_lowest_error(spark, medium_dir, rows):
    trials = salary_models.tune_boosted_salary_model(spark, medium_dir).toPandas()
    fold_sizes = pd.Series(rows.index.get_level_values("season") % 3).value_counts()
    best_depth = (
        (trials["mean_absolute_error"] * trials["test_rows"])
        .groupby(trials["max_depth"])
        .sum()
        .idxmin()
    )
    assert len(trials) == 9 and list(trials["test_rows"]) == list(
        fold_sizes[trials["fold"]]
    )
    assert set(trials["train_rows"] + trials["test_rows"]) == {len(rows)}
    assert (trials["mean_absolute_error"] < trials["baseline_error"]).all()
    assert trials["is_best"].equals(trials["max_depth"] == best_depth)


def test_streaming_scores_match_saved_model_with_out_of_order_rows(
    spark, medium_dir, out_dir, tmp_path, boosted, monkeypatch
):
    monkeypatch.delattr(salary, "train")
    tables = read_tables(medium_dir)
    stats = tables["raw_season_stats"]
    inflated_stats = {"g": "82", "mp": "40", "pts": "50"}
    later_duplicates = [
        row | inflated_stats | {"row_idx": row["row_idx"] + 10**9}
        for row in stats[-200:]
    ]
    data_dir = write_tables(
        tmp_path,
        {"raw_season_stats": later_duplicates, "raw_salaries": tables["raw_salaries"]},
    )
    stream_salary_scoring(spark, data_dir, out_dir)
    write_tables(tmp_path, {"raw_season_stats": stats}, "second")
    scores = to_pandas_by_stint(stream_salary_scoring(spark, data_dir, out_dir))

    eligible_df = inputs.stats(spark, medium_dir).filter(
        "games_played >= 20 AND minutes_played >= 10"
    )
    assert scores.index.equals(
        to_pandas_by_stint(
            eligible_df.dropna(subset=[*STINT_KEY, *salary.REQUIRED_FEATURES])
        ).index
    )
    assert scores["predicted_salary"][boosted.index].equals(boosted)
    assert_allclose(
        scores["overpay_amount"],
        scores["actual_salary"] - scores["predicted_salary"],
        rtol=0,
        atol=0.5,
    )


def test_dashboard_writes_extracts_for_five_pages(spark, medium_dir, out_dir):
    extracts = dashboard_extracts(spark, medium_dir, out_dir).collect()
    assert len({extract.page for extract in extracts}) == 5
    for page, name, *shape in extracts:
        assert (
            list(pd.read_parquet(f"{out_dir}/dashboard/{page}/{name}").shape) == shape
            and shape[0] > 0
        )
