"""Tests for team reports, using small inputs with hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from hoopledger.plans import teams
from tests.support import assert_same_rows, make_game, line, collect_rows


def test_team_game_totals_resolve_conflicting_results_by_majority_vote(run):
    lines = [
        line(0, wl="W", reb=3, matchup="AAA vs. BBB"),
        line(
            0, player_name=None, wl="W", pts=None, season=2018, game_date="2019-11-04"
        ),
        line(0, player_name="Cy", wl="L", pts=5),
        line(0, player_name="Di", wl="L", mins="DNP"),
        *[line(0, player_name=result, team="BBB", wl=result) for result in "WLw"],
        line(0, player_name="Ed", team=None),
    ]
    assert sorted(collect_rows(run(teams.team_game_totals, raw_box_scores=lines))) == [
        ("g1", "AAA", 2018, date(2019, 11, 4), True, True, 3, 90.0, 15, 3, None, None),
        (
            "g1",
            "BBB",
            2019,
            date(2019, 11, 5),
            False,
            None,
            3,
            90.0,
            30,
            None,
            None,
            None,
        ),
    ]


def test_tied_teams_share_rank_and_team_without_results_has_null_rank(run):
    lines = [
        *make_game("1", "A", "C", 10, 4),
        *make_game("2", "C", "B", 7, 9),
        line(0, team="D", pts=None),
    ]
    assert sorted(collect_rows(run(teams.team_standings, raw_box_scores=lines))) == [
        (2019, "A", 1, 1, 0, 1, 1.0, 10.0, 1),
        (2019, "B", 1, 1, 0, 0, 1.0, 9.0, 1),
        (2019, "C", 2, 0, 2, 0, 0.0, 5.5, 3),
        (2019, "D", 1, 0, 0, 0, None, None, None),
    ]


def test_team_groups_are_connected_components_per_season(run):
    lines = [
        row
        for i, pair in enumerate(["CB", "BC", "CA", "XY"])
        for row in make_game(str(i), *pair, 2, 1)
    ]
    result = run(
        teams.connected_team_groups,
        raw_box_scores=lines + make_game("9", "X", "A", 2, 1, season=2020),
    )
    assert sorted(collect_rows(result)) == [
        *[(2019, team, "A", 3, 3) for team in "ABC"],
        *[(2019, team, "X", 2, 1) for team in "XY"],
        *[(2020, team, "A", 2, 1) for team in "AX"],
    ]


def test_four_factors(run):
    # A has 80 + 11 + 9 = 100 plays and 90 possessions, B has 78 + 22 + 25 = 125 and 110; the mean is 100 possessions.
    team_a_stats = {
        "pts": 110,
        "fgm": 40,
        "fga": 80,
        "fg3m": 10,
        "ftm": 20,
        "fta": 25,
        "oreb": 10,
        "dreb": 45,
        "tov": 9,
    }
    team_b_stats = {
        "pts": 117,
        "fgm": 39,
        "fga": 78,
        "ftm": 39,
        "fta": 50,
        "oreb": 15,
        "dreb": 40,
        "tov": 25,
    }
    lines = [
        line(0, team="A", **team_a_stats),
        line(0, player_name="Bo", team="B", **team_b_stats),
        line(0, game_id="lone", team="A", **team_a_stats),
    ]
    assert_same_rows(
        collect_rows(
            run(
                teams.team_four_factors,
                raw_box_scores=lines + make_game("early", "A", "B", 2, 1),
            )
        ),
        [
            (2019, "A", 1, 100.0, 110.0, 117.0, 0.5625, 0.09, 0.2, 0.25),
            (2019, "B", 1, 100.0, 117.0, 110.0, 0.5, 0.2, 0.25, 0.5),
        ],
    )


def test_expected_wins(run):
    lines = [
        *make_game("1", "A", "B", 11, 10),
        *make_game("2", "B", "A", 10, 11),
        *make_game("3", "A", "B", 10, 12),
    ]
    lines += [
        *make_game("4", "A", "B", 50, 0, wl=None),
        *make_game("5", "C", "D", 110, 100),
    ]
    # C's points ratio raised to the Pythagorean exponent: 1.1 ** 13.91 = 3.76506.
    assert_same_rows(
        collect_rows(run(teams.team_expected_wins, raw_box_scores=lines)),
        [
            (2019, "A", 3, 2, 32, 32, 1.5, 0.5),
            (2019, "B", 3, 1, 32, 32, 1.5, -0.5),
            (2019, "C", 1, 1, 110, 100, 0.79014, 0.20986),
            (2019, "D", 1, 0, 100, 110, 0.20986, -0.20986),
        ],
        tolerance=1e-5,
    )


def test_three_or_more_rest_days_share_one_bucket(run):
    results = {1: "W", 2: "L", 3: "W", 6: None, 10: "W", 30: "W"}
    lines = [
        line(0, game_id=day, game_date=f"2019-11-{day:02}", wl=result)
        for day, result in results.items()
    ]
    assert sorted(collect_rows(run(teams.rest_day_effects, raw_box_scores=lines))) == [
        (2010, 0, 2, 1, 0.5),
        (2010, 2, 0, 0, None),
        (2010, 3, 2, 2, 1.0),
    ]


def test_roster_continuity_requires_same_team_in_previous_season(run):
    stints = [("Ann", 2018, "A", 5), ("Bo", 2018, "B", 5), ("Cy", 2016, "A", 5)]
    stints += [
        ("Ann", 2019, "A", 30),
        ("Bo", 2019, "A", 6),
        ("Cy", 2019, "A", 4),
        (None, 2019, "A", 9),
    ]
    lines = [
        line(0, player_name=name, game_id=season, season=season, team=team, mins=mins)
        for name, season, team, mins in stints
    ]
    assert collect_rows(run(teams.roster_continuity, raw_box_scores=lines)) == [
        (2019, "A", 3, 1, 0.75)
    ]


def test_season_outlook_ignores_results_after_year_end_cutoff(run):
    after_cutoff = {"game_date": "2020-01-01"}
    lines = [
        *make_game("1", "A", "B", 2, 1, game_date="2019-12-31"),
        *make_game("2", "B", "A", 9, 1, **after_cutoff),
    ]
    lines += [
        *make_game("3", "X", "Y", 2, 1, **after_cutoff),
        *make_game("4", "P", "Q", 2, 1),
    ]
    rows = sorted(collect_rows(run(teams.season_outlook, raw_box_scores=lines)))
    # A 20-point Elo advantage gives a 52.875% win probability. If B wins the rematch, A and B tie for first place.
    assert_same_rows(
        [row[1:-1] for row in rows],
        [
            *[("A", 1, 1, 1510.0, 1.52875), ("B", 0, 1, 1490.0, 0.47125)],
            *[
                ("P", 1, 0, 1510.0, 1.0),
                ("Q", 0, 0, 1490.0, 0.0),
                ("X", 0, 1, 1500.0, 0.5),
                ("Y", 0, 1, 1500.0, 0.5),
            ],
        ],
        tolerance=1e-5,
    )
    assert [row[-1] for row in rows] == pytest.approx(
        [0.76438, 0.23562, 1, 0, 0.5, 0.5], abs=0.02
    )
    assert sum(row[-1] for row in rows) == pytest.approx(3)
