"""Accuracy tests for forecasts, similarity and sketches against exact results, plus data leakage checks."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hoopledger.analytics.sketches import PERCENTILES, QUANTILE_STATS
from hoopledger.analytics.views import STINT_KEY
from hoopledger.models import forecasts, similarity, unrecorded
from hoopledger.models.salary import FEATURES
from hoopledger.plans import inputs, league, players, salary_models, teams
from hoopledger.sources.frames import create_local_df
from tests.support import assert_same_rows, collect_rows

STYLE_STATS = list(similarity.STYLE_STATS)


@pytest.fixture(scope="module")
def lines(spark, medium_dir):
    return inputs.lines(spark, medium_dir).checkpoint()


@pytest.fixture(scope="module")
def games(spark, medium_dir):
    return (
        teams.game_results(spark, medium_dir)
        .dropna(subset=["season", "game_date", "home_won"])
        .checkpoint()
    )


def standardise(features: pd.DataFrame) -> np.ndarray:
    imputed = features.fillna(features.mean())
    return ((imputed - imputed.mean()) / imputed.std(ddof=0)).to_numpy()


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


def test_scoring_forecast_beats_persistence_baseline(spark, medium_dir, lines):
    forecast = players.next_season_scoring(spark, medium_dir).toPandas()
    player_seasons = (
        lines.select("player_name", "season", "points")
        .dropna()
        .toPandas()
        .groupby(["player_name", "season"])
    )
    eligible_ppg = (
        player_seasons["points"].mean()[player_seasons.size() >= 20].to_dict()
    )
    keys = list(zip(forecast["player_name"], forecast["season"]))
    assert sorted(keys) == sorted(key for key in eligible_ppg if key[1] >= 2015)
    assert_allclose(
        forecast["next_ppg"],
        [eligible_ppg.get((name, season + 1), np.nan) for name, season in keys],
    )
    mse = (
        forecast[["forecast_ppg", "ppg"]]
        .sub(forecast["next_ppg"], axis=0)
        .pow(2)
        .mean()
    )
    assert forecast["forecast_ppg"].notna().all() and mse["forecast_ppg"] < mse["ppg"]


def test_scoring_forecast_has_no_leakage_from_future_seasons(lines):
    def forecast_through_2016(lines_df):
        return collect_rows(
            forecasts.forecast_next_season_scoring(lines_df)
            .filter("season <= 2016")
            .drop("next_ppg")
        )

    assert_same_rows(
        forecast_through_2016(lines.filter("season <= 2016")),
        forecast_through_2016(lines),
    )


def test_win_probabilities_beat_home_win_rate_baseline(spark, medium_dir, games):
    # Once a session has observed metrics, it can no longer be serialised to tasks as part of a fitted model.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    predictions = teams.game_win_probability(spark, medium_dir).toPandas()
    results = games.toPandas()
    probabilities = predictions["home_win_probability"]
    labels = predictions["home_won"]
    home_win_rate = results[results["season"] < 2015]["home_won"].mean()
    assert sorted(predictions["game_id"]) == sorted(
        results[results["season"] >= 2015]["game_id"]
    )
    assert probabilities.between(0, 1, inclusive="neither").all()
    assert ((probabilities - labels) ** 2).mean() < 0.99 * (
        (home_win_rate - labels) ** 2
    ).mean()


def test_win_probabilities_have_no_leakage_from_same_day_or_future_games(games):
    cutoff_date = (
        games.filter(F.col("game_date") > date(2018, 1, 1))
        .agg(F.min("game_date"))
        .first()[0]
    )
    on_or_after_cutoff = F.col("game_date") >= cutoff_date
    perturbed_columns = {
        "home_won": F.col("home_won") != on_or_after_cutoff,
        "margin": F.when(on_or_after_cutoff, 0).otherwise(F.col("margin")),
    }

    def predict_through_cutoff(games_df):
        return collect_rows(
            forecasts.predict_home_win_probabilities(games_df)
            .filter(F.col("game_date") <= cutoff_date)
            .drop("home_won")
        )

    assert_same_rows(
        predict_through_cutoff(games.withColumns(perturbed_columns)),
        predict_through_cutoff(games),
    )


def test_forecasts_fall_back_to_baselines_without_training_data(lines, games):
    scoring_rows = forecasts.forecast_next_season_scoring(
        lines.filter("season >= 2015")
    ).collect()
    assert scoring_rows and all(row.forecast_ppg == row.ppg for row in scoring_rows)
    probability_rows = forecasts.predict_home_win_probabilities(
        games.filter("season >= 2015")
    ).collect()
    assert {row.home_win_probability for row in probability_rows} == {0.5}


def test_comparable_players_have_high_recall_against_exact_neighbours(spark, large_dir):
    stints = (
        salary_models.salary_model_split(spark, large_dir)
        .toPandas()
        .set_index(list(STINT_KEY))
        .sort_index()
    )
    points = standardise(stints[list(FEATURES)])
    names = stints.index.get_level_values("player_name").to_numpy()
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    distances[names[:, None] == names] = np.inf

    neighbours = (
        salary_models.comparable_players(spark, large_dir)
        .toPandas()
        .sort_values([*STINT_KEY, "place"])
    )
    neighbour_idx = stints.index.get_indexer(
        pd.MultiIndex.from_frame(
            neighbours[["other_player", "other_season", "other_team"]]
        )
    )
    assert (
        np.mean(neighbours["distance"] <= np.sort(distances)[:, 4].repeat(5) + 1e-9)
        > 0.97
    )
    assert_allclose(
        neighbours["distance"],
        distances[np.arange(len(stints)).repeat(5), neighbour_idx],
    )
    assert list(neighbours["other_salary"]) == list(
        stints["salary"].iloc[neighbour_idx]
    )


def test_imputation_beats_per_minute_baseline_on_held_out_odd_seasons(lines):
    join_keys = ["player_name", "game_id"]
    imputed = (
        unrecorded.impute_unrecorded_stats(lines)
        .toPandas()
        .merge(lines.select(*join_keys, "minutes").toPandas(), validate="1:1")
    )
    error_ratios = []
    for stat in unrecorded.IMPUTED_STATS:
        train, holdout = (
            imputed[imputed[stat].notna() & (imputed["season"] % 2 == parity)]
            for parity in (0, 1)
        )
        baseline = holdout["minutes"] * train[stat].sum() / train["minutes"].sum()
        error_ratios.append(
            ((holdout[f"est_{stat}"] - holdout[stat]) ** 2).sum()
            / ((baseline - holdout[stat]) ** 2).sum()
        )
    assert np.mean(error_ratios) < 0.85 and max(error_ratios) < 1
    assert len(imputed) == lines.count() and (imputed.filter(like="est_") >= 0).all(
        axis=None
    )

    masked_columns = {
        stat: F.when(F.col("season") % 2 == 0, F.col(stat))
        for stat in unrecorded.IMPUTED_STATS
    }
    masked_result = unrecorded.impute_unrecorded_stats(
        lines.repartition(5).withColumns(
            masked_columns | {"blocks": F.lit(None).cast("int")}
        )
    )
    masked_result = imputed[join_keys].merge(masked_result.toPandas())
    assert (
        masked_result["est_steals"].equals(imputed["est_steals"])
        and masked_result["est_blocks"].isna().all()
    )


def test_archetype_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    stats_df = inputs.stats(spark, medium_dir)
    archetypes_df = players.player_archetypes(spark, medium_dir)
    stints = (
        stats_df.toPandas()
        .query("games_played >= 20 and minutes_played >= 10")
        .dropna(subset=STYLE_STATS)
    )
    stints = stints.merge(
        archetypes_df.toPandas(), on=list(STINT_KEY), how="outer", validate="1:1"
    )
    points = standardise(stints[STYLE_STATS].div(stints["minutes_played"], axis=0))
    labels = stints["archetype"]
    distances = np.linalg.norm(
        points[:, None] - pd.DataFrame(points).groupby(labels).mean().to_numpy(), axis=2
    )

    assert set(labels) == set(range(6))
    assert_allclose(stints["distance"], distances[stints.index, labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (stints["distance"] ** 2).sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(10)
    )
    assert_same_rows(
        collect_rows(similarity.cluster_archetypes(stats_df.repartition(5))),
        collect_rows(archetypes_df),
    )


@pytest.mark.parametrize("distinct_points", [1, 6])
def test_low_cardinality_input_gets_one_archetype_per_distinct_point(
    spark, distinct_points
):
    stats_schema = ", ".join(
        f"{name} double" for name in ("games_played", "minutes_played", *STYLE_STATS)
    )
    rows = [
        (None, year, "AAA", 20, 10, min(year, distinct_points), 1, 1, 1, 1, 1)
        for year in range(1, 40)
    ]
    stats_df = create_local_df(
        spark, rows, f"player_name string, season int, team string, {stats_schema}"
    )
    archetypes = similarity.cluster_archetypes(stats_df, restarts=1).toPandas()
    assert (
        len(archetypes) == len(rows)
        and archetypes["archetype"].nunique() == distinct_points
    )
    assert_allclose(archetypes["distance"], 0, atol=1e-9)


def test_approximate_distinct_counts_are_within_tolerance(spark, medium_dir, lines):
    box_scores = (
        lines.select("season", "player_name", "game_id")
        .dropna(subset="season")
        .toPandas()
    )
    span_starts = {
        "season": box_scores["season"],
        "decade": box_scores["season"] // 10 * 10,
    }
    estimates = league.approx_distinct_players(spark, medium_dir).collect()
    assert (
        len(estimates)
        == span_starts["season"].nunique() + span_starts["decade"].nunique() + 1
    )
    for span, first_season, *counts in estimates:
        span_rows = (
            box_scores
            if span == "all"
            else box_scores[span_starts[span] == first_season]
        )
        assert counts == pytest.approx(
            list(span_rows[["player_name", "game_id"]].nunique()), rel=0.05, abs=2
        )


def test_approximate_percentiles_are_observed_values_within_rank_error(
    spark, medium_dir, lines
):
    unpivoted = (
        lines.select("season", *QUANTILE_STATS).toPandas().melt("season").dropna()
    )
    groups = {
        key: values.to_numpy()
        for key, values in unpivoted.groupby(["season", "variable"])["value"]
    }
    for season, stat, count, *estimates in league.approx_stat_quantiles(
        spark, medium_dir
    ).collect():
        values = groups.pop((season, stat))
        assert count == len(values)
        for percentile, estimate in zip(PERCENTILES, estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
            assert (values <= estimate).sum() >= (percentile / 100 - 0.005) * count - 1
    assert not groups
