"""Tests for player reports, using small inputs with hand-calculated results."""

from __future__ import annotations

from datetime import date

from hoopledger.plans import players
from tests.support import (
    assert_same_rows,
    line,
    make_player_lines,
    collect_rows,
    make_stint,
)


def november_date(day):
    return date(2019, 11, day)


def test_season_ratios_use_only_rows_with_both_numerator_and_denominator(run):
    lines = [
        line(0, pts=22, fgm=5, fga=10, fg3m=0, fg3a=0, ftm=12, fta=25),
        line(0, game_id="g2", team="BBB", mins=6, pts=2, fgm=1, fga=10),
        line(0, game_id="g3", team=None, pts=None, fga=7),
    ]
    expected = [("Ann", 2019, 3, 2, 66.0, 24, 0.3, None, 0.48, 22 / 42, 24.0)]
    assert_same_rows(
        collect_rows(run(players.player_season_totals, raw_box_scores=lines)), expected
    )


def test_season_leaders_require_twenty_games_and_include_ties_for_tenth(run):
    points = [*range(30, 21, -1), 15, 15, 14]
    lines = [
        row
        for i, pts in enumerate(points)
        for row in make_player_lines(20, player_name=i, pts=pts)
    ]
    lines += [*make_player_lines(19, pts=99), line(0, pts=None)]
    expected = [
        (2019, "points", str(i), 20, 20 * pts, float(pts), min(i + 1, 10))
        for i, pts in enumerate(points[:11])
    ]
    assert_same_rows(
        collect_rows(run(players.season_leaders, raw_box_scores=lines)), expected
    )


def test_rolling_form_uses_ten_game_window_and_does_not_flag_tied_high(run):
    lines = [
        *make_player_lines(1, pts=28, mins=40),
        *make_player_lines(1, 1, pts=None),
        *make_player_lines(8, 2),
        *make_player_lines(1, 14, pts=28),
    ]
    rolling_stats = sorted(
        row[3:]
        for row in collect_rows(run(players.rolling_player_form, raw_box_scores=lines))
    )
    assert rolling_stats[:2] + rolling_stats[-2:] == [
        (1, 28, None, 28.0, 40.0, 28, True),
        (2, None, 1, 28.0, 35.0, 28, False),
        (10, 10, 1, 12.0, 31.0, 108, False),
        (11, 28, 5, 12.0, 30.0, 136, False),
    ]


def test_scoring_streak_ends_on_nineteen_or_null_points_but_not_on_trade(run):
    lines = [
        *make_player_lines(3, pts=20),
        *make_player_lines(1, 3, pts=19),
        *make_player_lines(2, 4, pts=50),
        *make_player_lines(1, 6, pts=None),
    ]
    lines += [
        *make_player_lines(2, 7, pts=21),
        *make_player_lines(2, 20, pts=30, team="BBB"),
    ]
    assert sorted(collect_rows(run(players.scoring_streaks, raw_box_scores=lines))) == [
        ("Ann", "g000", november_date(1), november_date(3), 3, 60),
        ("Ann", "g007", november_date(8), november_date(22), 4, 102),
    ]


def test_returning_to_former_team_starts_new_stint(run):
    lines = [
        *make_player_lines(1),
        *make_player_lines(1, 1, team=None),
        *make_player_lines(1, 2),
        *make_player_lines(2, 3, team="BBB"),
        *make_player_lines(1, 9),
    ]
    assert sorted(
        collect_rows(run(players.player_team_history, raw_box_scores=lines))
    ) == [
        (
            "Ann",
            1,
            "AAA",
            november_date(1),
            november_date(3),
            2,
            "BBB",
            november_date(4),
        ),
        (
            "Ann",
            2,
            "BBB",
            november_date(4),
            november_date(5),
            2,
            "AAA",
            november_date(10),
        ),
        ("Ann", 3, "AAA", november_date(10), november_date(10), 1, None, None),
    ]


def test_malformed_matchup_counts_as_away(run):
    lines = [
        *make_player_lines(1, matchup="A vs. B", wl="W", fga=10, fta=0),
        *make_player_lines(1, 1, matchup="A vs B", wl="w", pts=7),
    ]
    result = run(
        players.home_away_splits,
        raw_box_scores=lines + make_player_lines(1, 2, wl="W", pts=None),
    )
    assert collect_rows(result) == [("Ann", 2019, 1, 2, 1, 1, 10.0, 7.0, 0.5, None)]


def test_era_adjusted_scoring_is_relative_to_qualified_players_in_same_season(run):
    lines = [
        row
        for name, pts in zip("ABCD", (10, 10, 30, 30))
        for row in make_player_lines(20, player_name=name, pts=pts)
    ]
    lines += [
        *make_player_lines(19, pts=99),
        *make_player_lines(20, 50, season=1950, pts=0),
    ]
    assert_same_rows(
        collect_rows(run(players.era_adjusted_scoring, raw_box_scores=lines)),
        [
            *[(name, 2019, 20, 10.0, 50.0, -1.0, 0.5) for name in "AB"],
            *[(name, 2019, 20, 30.0, 150.0, 1.0, 1.0) for name in "CD"],
            ("Ann", 1950, 20, 0.0, None, None, 1.0),
        ],
    )


def test_aging_curve_pairs_consecutive_seasons_and_weights_stints_by_games(run):
    stats = [
        make_stint("Ann", 2018, g=5, pts=22),
        make_stint("Ann", 2018, tm="BBB", age=26, g=15),
        make_stint("Ann", age=26, mp=20),
    ]
    stats += [
        make_stint("Bo", 2018),
        make_stint("Bo", age=26, g=19),
        make_stint("Cy", 2018),
        make_stint("Cy", age=27),
    ]
    stats += [make_stint("Di", 2018, age=None), make_stint("Di")]
    assert collect_rows(run(players.aging_curve, raw_season_stats=stats)) == [
        (25, 1, 13.0, 10.0, 10.0, 20.0)
    ]


def test_teammate_pairs_require_fifty_games_on_same_team(run):
    lines = [
        *make_player_lines(51, wl="W"),
        *make_player_lines(49, player_name="Bo", wl="W", pts=1),
        *make_player_lines(49, player_name="Cy"),
    ]
    lines += [
        *make_player_lines(1, 49, player_name="Bo", pts=None),
        *make_player_lines(51, player_name="Di", team="BBB"),
    ]
    result = run(players.teammate_pairs, raw_box_scores=lines)
    assert collect_rows(result) == [
        ("Ann", "Bo", 50, 49, 549, november_date(1), date(2019, 12, 20))
    ]


def test_usage_rate_is_share_of_team_plays_while_on_court(run):
    # The team has 100 plays in 48 minutes, so 50 in Ann's 24 minutes. Ann uses 7 + 11 + 2 of them.
    lines = [
        line(0, mins=24, pts=30, fga=7, fta=25, tov=2),
        line(0, player_name=None, mins=200, fga=70, fta=0, tov=10),
        line(0, player_name="Bo", mins=16, fga=0, fta=0, tov=0),
        line(0, player_name="Cy", fga=50, fta=0),
    ]
    assert_same_rows(
        collect_rows(run(players.player_usage_rates, raw_box_scores=lines)),
        [
            ("Ann", 2019, "AAA", 1, 24.0, 20.0, 40.0, 1.5),
            ("Bo", 2019, "AAA", 1, 16.0, 0.0, 0.0, None),
        ],
    )


def test_best_single_games_rank_by_game_score_and_include_ties_beyond_top_ten(run):
    # 30 + 4.4 - 14 + 2.4 - 3.2 + 1.4 + 1.5 + 2.8 + 3 + 0.7 - 7 - 3.6 = 18.4
    stats = dict(
        pts=30,
        fgm=11,
        fga=20,
        ftm=6,
        fta=8,
        oreb=2,
        dreb=5,
        ast=4,
        stl=3,
        blk=1,
        tov=7,
        pf=9,
    )
    lines = [
        *make_player_lines(11, **stats),
        *make_player_lines(1, 11, **stats | {"stl": 4}),
        *make_player_lines(1, 12, **stats | {"pts": 29}),
    ]
    result = run(players.best_single_games, raw_box_scores=[*lines, line(0, pts=100)])
    assert sorted(collect_rows(result.select("game_rank", "game_score"))) == [
        (1, 19.4),
        *[(2, 18.4)] * 11,
    ]
