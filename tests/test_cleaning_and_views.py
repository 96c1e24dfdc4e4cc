"""Tests for the cleaning rules and standard views, using hand-written rows."""

from __future__ import annotations

from hoopledger.analytics import cleaning, views
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.layouts import BOX_SCORES, PAYROLL, SALARIES, SEASON_STATS
from tests.support import assert_same_rows, line, make_raw_df, collect_rows

SALARY_COLUMNS = (
    "player_name string, season int, salary bigint, salary_inflation_adj bigint"
)


def clean_rows(spark, layout, rows):
    indexed_rows = [{"row_idx": i} | row for i, row in enumerate(rows)]
    return cleaning.clean(make_raw_df(spark, layout.raw_table, indexed_rows), layout)


def test_deduplication_ignores_unplayed_lines_and_keeps_earliest(spark):
    unplayed_rows = [
        line(i, mins=minutes) for i, minutes in enumerate(["0", "-1", None, "DNP"])
    ]
    lines_df = clean_rows(
        spark,
        BOX_SCORES,
        [line(9, mins="20"), *unplayed_rows, line(8, mins="16", pts="1")],
    )
    assert collect_rows(lines_df.select("minutes", "pts_per36")) == [(16.0, 2.3)]


def test_drops_total_rows_and_null_teams(spark):
    rows = [
        {"player": "Ann", "season": "2019", "tm": team}
        for team in ("AAA", "BBB", "TOT", None, "tot", "AAA")
    ]
    assert_same_rows(
        collect_rows(clean_rows(spark, SEASON_STATS, rows).select("team")),
        [("AAA",), ("BBB",), ("tot",)],
    )


def test_keeps_earliest_valid_salary_per_parsed_season(spark):
    raw_values = [("2019", "n/a"), ("2019.0", "$100"), ("2019", "$300")]
    rows = [
        {"player_name": "Ann", "season_start_year": season, "salary": amount}
        for season, amount in raw_values
    ]
    assert collect_rows(clean_rows(spark, SALARIES, rows)) == [("Ann", 2019, 100, None)]


def test_payroll_is_not_deduplicated(spark):
    rows = [
        {"team": "Alphas", "season_start_year": "2019", "payroll": amount}
        for amount in ("$0", "$0", None)
    ]
    assert (
        collect_rows(clean_rows(spark, PAYROLL, rows))
        == [("Alphas", 2019, 0, None)] * 2
    )


def test_shooting_averages_are_means_of_per_game_percentages(spark):
    games = [
        line(0, fgm="1", fga="1", fg_pct="1"),
        line(1, game_id="g2", fgm="1", fga="10", fg_pct=".1"),
    ]
    assert (
        views.season_averages(clean_rows(spark, BOX_SCORES, games)).first().fg_pct
        == 0.55
    )


def test_career_stats_require_at_least_fifty_games(spark):
    games = [
        line(i, game_id=str(i), player_name="Ann" if i < 49 else "Bo")
        for i in range(99)
    ]
    careers_df = views.compute_career_stats(clean_rows(spark, BOX_SCORES, games))
    assert collect_rows(careers_df.select("player_name", "career_games")) == [
        ("Bo", 50)
    ]


def test_league_trends_are_sorted_by_season_nulls_first(spark):
    games = [
        line(i, game_id=season, season=season)
        for i, season in enumerate(["2019", "soon", "1950"])
    ]
    trends_df = views.league_trends(clean_rows(spark, BOX_SCORES, games))
    assert [row.season for row in trends_df.collect()] == [None, 1950, 2019]


def test_joins_full_salary_to_each_stint_on_exact_name(spark):
    traded_rows = [line(0, pts="2"), line(1, game_id="g2", team="BBB", pts="0")]
    lines_df = clean_rows(
        spark,
        BOX_SCORES,
        [*traded_rows, line(2, player_name="ANN"), line(3, player_name=None)],
    )
    salaries_df = create_local_df(
        spark, [("Ann", 2019, 1_000_001, None), (None, 2019, 5, 5)], SALARY_COLUMNS
    )
    stints_df = views.join_stats_with_salary(
        views.season_averages(lines_df), salaries_df
    )
    assert_same_rows(
        collect_rows(
            stints_df.select("team", "salary", "cost_per_point", "ppg_per_million")
        ),
        [("AAA", 1_000_001, 500_001.0, 2.0), ("BBB", 1_000_001, None, 0.0)],
    )


def test_training_stints_require_minimum_games_minutes_and_salary(spark):
    cases = {
        "eligible": ("20", "10", 1),
        "few games": ("19", "10", 1),
        "unknown games": (None, "10", 1),
        "few minutes": ("20", "9.9", 1),
        "unpaid": ("20", "10", 0),
    }
    rows = [
        {"player": name, "season": "2019", "tm": "AAA", "g": g, "mp": mp}
        for name, (g, mp, _) in cases.items()
    ]
    salaries_df = create_local_df(
        spark,
        [(name, 2019, 9, case[2]) for name, case in cases.items()],
        SALARY_COLUMNS,
    )
    stints_df = views.get_paid_stints(
        clean_rows(spark, SEASON_STATS, rows), salaries_df
    )
    assert collect_rows(stints_df.select("player_name", "salary")) == [("eligible", 1)]
