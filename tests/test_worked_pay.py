"""Tests for salary and payroll reports, using small inputs with hand-calculated results."""

from __future__ import annotations

import random
from itertools import product

from hoopledger.analytics.lineups import POSITIONS
from hoopledger.plans import pay, salary_models
from tests.support import (
    assert_same_rows,
    make_game,
    line,
    make_payroll,
    make_player_lines,
    collect_rows,
    salary,
    make_stint,
)

TEAM_DIRECTORY = [
    {"team_name": name, "team": name[0]}
    for name in ("Ants", "Aces", "Bees", "Cats", "Dogs")
]
TRADED_PLAYER_TABLES = {
    "raw_box_scores": [
        *[*make_player_lines(3, team="A"), *make_player_lines(1, 10, team="B", pts=0)],
        *[
            *make_player_lines(8, player_name="Bo", team="A"),
            *make_player_lines(2, 10, player_name="Cy", team="B"),
        ],
    ],
    "raw_salaries": [
        salary("Ann", 400),
        salary("Bo", 100),
        salary("Cy", -8),
        salary("Di", 70),
        salary(None, 5),
    ],
}


def test_spending_efficiency_keeps_first_payroll_and_ranks_ties_equally(run):
    lines = [
        *make_game("1", "A", "C", 2, 1),
        *make_game("2", "A", "C", 2, 1),
        *make_game("3", "B", "C", 2, 1),
    ]
    payrolls = [
        make_payroll("Ants", 200, 300),
        make_payroll("Aces", 999),
        make_payroll("Bees", 100),
        make_payroll("Cats", 50, 60),
    ]
    payrolls += [make_payroll("Dogs", 1), make_payroll("Unknown", 1)]
    result = run(
        pay.team_spending_efficiency,
        raw_box_scores=lines,
        raw_payroll=payrolls,
        team_directory=TEAM_DIRECTORY,
    )
    assert sorted(collect_rows(result)) == [
        (2019, "A", "Ants", 200, 300, 2, 1.0, 100.0, 150.0, 1),
        (2019, "B", "Bees", 100, None, 1, 1.0, 100.0, None, 1),
        (2019, "C", "Cats", 50, 60, 0, 0.0, None, None, None),
    ]


def test_payroll_wins_correlation_requires_three_teams_and_averages_tied_ranks(run):
    # Payrolls of 1, 2 and 6 million correspond to win rates of 0, 1 and 1.
    lines = [
        *make_game("1", "B", "A", 2, 1),
        *make_game("2", "C", "A", 2, 1),
        *make_game("3", "A", "B", 2, 1, season=2000),
    ]
    payrolls = [
        make_payroll(name, millions * 10**6)
        for name, millions in (("Ants", 1), ("Bees", 2), ("Cats", 6))
    ]
    payrolls += [
        make_payroll("Ants", 1, season=2000),
        make_payroll("Bees", 2, season=2000),
    ]
    result = run(
        pay.payroll_wins_correlation,
        raw_box_scores=lines,
        raw_payroll=payrolls,
        team_directory=TEAM_DIRECTORY,
    )
    assert_same_rows(
        collect_rows(result),
        [(2019, 3, (3 / 7) ** 0.5, 0.75**0.5, 1 / 7), (2000, 2, None, None, None)],
    )


def test_salary_is_prorated_by_games_played(run):
    assert sorted(
        collect_rows(run(pay.prorated_stint_salaries, **TRADED_PLAYER_TABLES))
    ) == [
        ("Ann", 2019, "A", 3, 4, 30, 400, 300.0, 10.0),
        ("Ann", 2019, "B", 1, 4, 0, 400, 100.0, None),
        ("Bo", 2019, "A", 8, 8, 80, 100, 100.0, 1.25),
        ("Cy", 2019, "B", 2, 2, 20, -8, -8.0, -0.4),
    ]


def test_payroll_comparison_includes_only_positive_salaries(run):
    payrolls = [make_payroll("Ants", 500), make_payroll("Cats", 9)]
    assert sorted(
        collect_rows(
            run(
                pay.payroll_vs_salaries,
                **TRADED_PLAYER_TABLES,
                raw_payroll=payrolls,
                team_directory=TEAM_DIRECTORY,
            )
        )
    ) == [
        (2019, "A", 500, 2, 400.0, 0.75, 0.8),
        (2019, "B", None, 1, 100.0, 1.0, None),
        (2019, "C", 9, 0, None, None, None),
    ]


def test_pay_for_missed_games_includes_traded_players_and_players_without_games(run):
    # Ann played 4 games: half of A's 8, and more than B's 2. The rows sum to $575, the total of all positive salaries.
    assert_same_rows(
        collect_rows(run(pay.pay_for_missed_games, **TRADED_PLAYER_TABLES)),
        [
            (2019, "A", 8, 2, 3.0, 400.0, 150.0, 0.375),
            (2019, "B", 2, 1, 0.0, 100.0, 0.0, 0.0),
            (2019, None, None, 2, None, 75.0, 75.0, 1.0),
        ],
    )


def test_salary_distribution_computes_percentiles_and_gini_with_ties(run):
    amounts = {"A": 10, "B": 10, None: 20, "D": 60, "E": 0, "F": None}
    rows = [
        *[salary(name, 1, amount) for name, amount in amounts.items()],
        salary("A", 1, 7, season=2000),
    ]
    assert_same_rows(
        collect_rows(run(pay.salary_distribution, raw_salaries=rows)),
        [
            (2019, 4, 100, 25.0, 10.0, 15.0, 48.0, 60, 0.4),
            (2000, 1, 7, 7.0, 7.0, 7.0, 7.0, 7, 0.0),
        ],
    )


def test_salary_changes_use_previous_salary_across_season_gaps(run):
    rows = [
        salary("Ann", 100, 200, 2000),
        salary("Ann", 150, 150, 2005),
        salary("Ann", -5),
        salary(None, 1),
    ]
    assert sorted(collect_rows(run(pay.salary_changes, raw_salaries=rows))) == [
        ("Ann", 2000, 100, None, None, None, None, 100),
        ("Ann", 2005, 150, 2000, 100, 50, 0.75, 250),
        ("Ann", 2019, -5, 2005, 150, -155, None, 245),
    ]


def test_value_leaders_qualify_by_rounded_minutes(run):
    stints = {"A": (20, 9.95, 10, 2), "B": (20, 30, 20, 4), "C": (20, 30, 10, 3)}
    stints |= {"D": (19, 30, 50, 1), "E": (20, 9.94, 50, 1), "F": (20, 30, 50, 0)}
    lines = [
        row
        for name, (games, mins, pts, _) in stints.items()
        for row in make_player_lines(games, player_name=name, mins=mins, pts=pts)
    ]
    salaries = [
        salary(name, millions * 10**6) for name, (*_, millions) in stints.items()
    ]
    result = run(pay.value_leaders, raw_box_scores=lines, raw_salaries=salaries)
    assert sorted((row[0], *row[-2:]) for row in collect_rows(result)) == [
        ("A", 5.0, 1),
        ("B", 5.0, 1),
        ("C", 3.33, 3),
    ]


def test_subtotals_are_distinguished_from_null_positions(run):
    stats = [
        make_stint("Ann"),
        make_stint("Ann", tm="BBB", pts=20),
        make_stint("Bo", pos=None, pts=None),
        make_stint("Cy", g=19),
    ]
    salaries = [salary("Ann", 1, 10), salary("Bo", 1, 40), salary("Cy", 1, 99)]
    by_position = [(0, "C", 2, 1, 10.0, 10.0, 15.0), (0, None, 1, 1, 40.0, 40.0, None)]
    by_position += [(2, None, 3, 2, 20.0, 10.0, 15.0)]
    cube_cells = product([(0, 2010), (4, None)], by_position, [(0, 25), (1, None)])
    expected = [
        (decade_bit + position_bit + age_bit, decade, position, age, *metrics)
        for (decade_bit, decade), (position_bit, position, *metrics), (
            age_bit,
            age,
        ) in cube_cells
    ]
    assert_same_rows(
        collect_rows(
            run(
                pay.pay_by_position_and_age,
                raw_season_stats=stats,
                raw_salaries=salaries,
            )
        ),
        expected,
    )


def test_draft_class_outcomes_omit_stats_and_salaries_for_duplicate_roster_names(run):
    players = [
        ("Ann", 2010, 70),
        ("Bo", 2010, None),
        ("Cy", 2010, 80),
        ("Cy", None, None),
    ]
    roster = [
        {"full_name": name, "pos": "G", "draft_year": year, "height_inches": height}
        for name, year, height in players
    ]
    lines = [
        *make_player_lines(50),
        *make_player_lines(49, player_name="Bo"),
        *make_player_lines(60, player_name="Cy"),
    ]
    salaries = [salary("Ann", 1, 5), salary("Bo", 1, 2), salary("Cy", 1, 100)]
    result = run(
        pay.draft_class_outcomes,
        player_roster=roster,
        raw_box_scores=lines,
        raw_salaries=salaries,
    )
    assert_same_rows(
        collect_rows(result),
        [(2010, "G", 3, 75.0, 2, 1, 50, 500, 7), (None, "G", 1, None, 0, 0, 0, 0, 0)],
    )


def test_feature_drift_is_measured_in_standard_deviations_of_all_prior_seasons(run):
    points = {("A", 2000): 10, ("A", 2001): 20, ("A", 2005): 30, ("B", 2005): None}
    stats = [make_stint(*key, pts=pts) for key, pts in points.items()]
    salaries = [salary(name, 1, 1, season) for name, season in points]
    result = run(
        salary_models.salary_feature_drift,
        raw_season_stats=stats,
        raw_salaries=salaries,
    )
    ppg_drift_df = result.filter("feature = 'ppg'").select(
        "season", "known_rows", "missing_rows", "shift"
    )
    assert_same_rows(
        collect_rows(ppg_drift_df),
        [(2000, 1, 0, None), (2001, 1, 0, None), (2005, 1, 1, 3.0)],
    )


def test_best_lineups_match_brute_force_pareto_frontier(run):
    rng = random.Random(2)
    position_pools = [
        {f"{position}-{i}": (rng.randint(1, 9), rng.randint(0, 9)) for i in range(5)}
        for position in POSITIONS
    ]
    candidates = {
        name: metrics for pool in position_pools for name, metrics in pool.items()
    }
    # Each scoring average has a 5 in the hundredths place, so it rounds up to the next tenth.
    stats = [
        make_stint(name, pos=name.split("-")[0], pts=f"0.{tenths}5")
        for name, (_, tenths) in candidates.items()
    ]
    stats += [
        make_stint("C-0", tm="BBB", pts=0),
        make_stint("Mix", pos="PG-SG", pts=50),
        make_stint("C-0", 2000),
    ]
    salaries = [salary(name, 1, cost) for name, (cost, _) in candidates.items()]
    salaries += [salary("Mix", 1, 1), salary("C-0", 1, 1, 2000)]

    totals = {
        tuple(map(sum, zip(*lineup)))
        for lineup in product(*[pool.values() for pool in position_pools])
    }
    pareto_frontier = {
        total
        for total in totals
        if not any(
            other[0] <= total[0] and other[1] >= total[1] for other in totals - {total}
        )
    }
    actual = sorted(
        collect_rows(
            run(
                pay.best_lineups_for_budget,
                raw_season_stats=stats,
                raw_salaries=salaries,
            )
        )
    )
    assert [row[:3] for row in actual] == [
        (2019, cost, (tenths + 5) / 10) for cost, tenths in sorted(pareto_frontier)
    ]
    assert [
        tuple(map(sum, zip(*map(dict.get, position_pools, row[3:])))) for row in actual
    ] == sorted(pareto_frontier)


def test_extreme_values_are_truncated_and_rounded_exactly_end_to_end(run):
    lines = [
        line(0, pts="1.99999999999999999", mins="12.3499999999"),
        line(0, player_name="Bo", mins="1e300"),
    ]
    lines += [line(0, player_name="Cy", mins="1e-300")]
    salaries = [salary("Ann", 10**15), salary("Bo", 25), salary("Cy", 16 * 10**6)]
    result = run(
        pay.player_stats_with_salary, raw_box_scores=lines, raw_salaries=salaries
    )
    assert sorted(
        collect_rows(
            result.select(
                "player_name", "mpg", "ppg", "cost_per_point", "ppg_per_million"
            )
        )
    ) == [
        ("Ann", 12.3, 1.0, 1e15, 0.0),
        ("Bo", 1e300, 10.0, 3.0, 400_000.0),
        ("Cy", 0.0, 10.0, 1_600_000.0, 0.63),
    ]
