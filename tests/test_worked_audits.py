"""Tests for audits, identity resolution and history against hand-computed results. Invalid values are synthetic."""

from __future__ import annotations

from datetime import datetime

from hoopledger.plans import audits, maintenance
from tests.support import (
    assert_same_rows,
    make_fix,
    line,
    make_payroll,
    make_player_lines,
    collect_rows,
    salary,
    make_stint,
    write_tables,
)


def test_single_value_can_determine_inferred_column_type(run):
    rows = [salary(None, 2**31, "5.0", " +7 "), salary(None, 1, 2**63, None)]
    result = run(
        audits.infer_column_types,
        raw_salaries=rows,
        raw_payroll=[make_payroll("nan", "$5", 1)],
    )
    profiles = {row[:2]: row[2:] for row in collect_rows(result)}
    assert profiles["raw_salaries", "player_name"] == (2, 0, 0, 0, "string")
    assert profiles["raw_salaries", "season_start_year"] == (1, 1, 0, 0, "int")
    assert profiles["raw_salaries", "salary"] == (0, 2, 0, 0, "bigint")
    assert profiles["raw_salaries", "inflation_adj_salary"] == (0, 0, 2, 0, "double")
    assert (
        profiles["raw_payroll", "team"]
        == profiles["raw_payroll", "payroll"]
        == (0, 0, 0, 1, "string")
    )


def test_quarantine_records_reason_for_each_dropped_row(run):
    result = run(
        audits.quarantine_dropped_rows,
        raw_box_scores=[
            line(0, mins=minutes, game_id=None) for minutes in ("DNP", 0, 5, 6)
        ],
        raw_season_stats=[make_stint("Ann", tm=team) for team in (None, "TOT", "AAA")],
        raw_salaries=[salary("Ann", amount) for amount in ("$1.2M", 0, 7)],
        raw_payroll=[make_payroll("Ants", amount) for amount in (1, 1, None)],
    )
    assert sorted(collect_rows(result)) == [
        ("raw_box_scores", 0, "no_minutes", None),
        ("raw_box_scores", 1, "not_played", None),
        ("raw_box_scores", 3, "duplicate", 2),
        ("raw_payroll", 2, "no_amount", None),
        ("raw_salaries", 0, "no_amount", None),
        ("raw_salaries", 2, "duplicate", 1),
        ("raw_season_stats", 0, "no_team", None),
        ("raw_season_stats", 1, "total_row", None),
    ]


def test_coverage_distinguishes_missing_from_unparseable_values(run):
    lines = [
        *[line(0, pts=value) for value in (None, "n/a", "7.9", "-2")],
        line(0, season="?", pts=None),
    ]
    result = run(audits.stat_coverage_by_season, raw_box_scores=lines)
    expected = [(2019, "pts", 1, 1, 2, -2.0, 7.0), (None, "pts", 1, 0, 0, None, None)]
    assert_same_rows(collect_rows(result.filter("column_name = 'pts'")), expected)
    assert result.count() == 40


def test_only_played_duplicates_with_different_values_conflict(run):
    lines = [
        line(0),
        line(0, pts="10.0", game_date="Nov 5, 2019"),
        line(0, mins=0, pts=1),
    ]
    lines += [
        line(0, game_id=None),
        line(0, game_id=None),
        line(0, game_id=None, pts=None, team="aaa"),
    ]
    assert collect_rows(run(audits.conflicting_box_scores, raw_box_scores=lines)) == [
        ("Ann", None, 3, 2, 3, "team,points")
    ]


def test_each_validation_rule_flags_only_its_own_violation(run):
    valid_stats = dict(
        wl="W", fgm=4, fga=4, ftm=2, fta=3, oreb=1, dreb=2, reb=3, plus_minus=-5
    )
    violations = {
        "missing_key": {"team": None},
        "missing_date": {"game_date": "2019-02-30"},
        "bad_result": {"wl": "w"},
        "negative_count": {"stl": -1},
        "made_over_attempted": {"fta": 1},
        "points_mismatch": {"fg3m": 1},
        "rebounds_mismatch": {"reb": 4},
    }
    lines = [
        line(0, game_id=rule, **valid_stats | overrides)
        for rule, overrides in violations.items()
    ]
    result = run(
        audits.box_score_rule_violations,
        raw_box_scores=[*lines, line(0, **valid_stats | {"oreb": None})],
    )
    assert_same_rows(
        collect_rows(result), [("Ann", rule, 2019, rule) for rule in violations]
    )


def test_season_sources_reconcile_within_tolerance(run):
    lines = [row for name in "ABCDE" for row in make_player_lines(2, player_name=name)]
    stats = [
        make_stint("A", g=2, pts=10.15),
        make_stint("B", g=2, pts=10.16),
        make_stint("C", g=None),
        make_stint("D", g=2, pts=None),
    ]
    result = run(
        audits.reconcile_season_sources,
        raw_box_scores=lines,
        raw_season_stats=[*stats, make_stint("F")],
    )
    assert sorted(collect_rows(result.drop("season", "team"))) == [
        ("A", 2, 2, 10.0, 10.15, "agree"),
        ("B", 2, 2, 10.0, 10.16, "points_differ"),
        ("C", 2, None, 10.0, 10.0, "games_differ"),
        ("D", 2, 2, 10.0, None, "points_differ"),
        ("E", 2, None, 10.0, None, "box_only"),
        ("F", None, 20, None, 10.0, "stats_only"),
    ]


def test_join_coverage_counts_traded_player_once(run):
    stats = [
        make_stint("Ann"),
        make_stint("Ann", tm="BBB"),
        make_stint("Bo"),
        make_stint(None),
        make_stint("Bo", 2000),
    ]
    salaries = [salary("Ann", 100), salary("bo", 30), salary("Cy", -5), salary(None, 9)]
    result = run(
        audits.salary_join_coverage, raw_season_stats=stats, raw_salaries=salaries
    )
    assert sorted(collect_rows(result)) == [
        (2000, 0, 1, 0, 0, 0),
        (2019, 1, 1, 2, 100, 25),
    ]


def test_fuzzy_match_suggests_closest_name_without_salary(run):
    stats = [
        make_stint(name)
        for name in ("José Ruiz*", "Jose Ruis", "Tim Ash", "Tom Ash", "Paid", "23")
    ]
    salaries = [
        salary(name, 1) for name in ("JOSE  RUIZ", "Tam Ash", "Paid", "Paif", "42")
    ]
    assert sorted(
        collect_rows(
            run(
                audits.match_salary_names, raw_season_stats=stats, raw_salaries=salaries
            )
        )
    ) == [
        ("42", 2019, None, None, 0),
        ("JOSE  RUIZ", 2019, "José Ruiz*", 0, 2),
        ("Paif", 2019, None, None, 0),
        ("Tam Ash", 2019, "Tim Ash", 1, 2),
    ]


def test_detects_namesakes_with_birth_years_two_apart(run):
    stats = [
        make_stint("Ann"),
        make_stint("Ann", 2020),
        make_stint("Bo"),
        make_stint("Bo", 2021),
        make_stint("Bo", 2022, age=None),
    ]
    roster = [{"full_name": name} for name in ("Ann", "Cy", "Cy", None, None)]
    result = run(audits.find_namesakes, raw_season_stats=stats, player_roster=roster)
    assert sorted(collect_rows(result)) == [
        ("Bo", 0, 2, 1994, 1996, 3),
        ("Cy", 2, 0, None, None, 0),
    ]


def test_reconciles_total_rows_with_stints(run):
    stats = [
        row
        for name in "ABCD"
        for row in (make_stint(name, g=30), make_stint(name, tm="BBB", g=10, pts=20))
    ]
    totals = {"A": (40, 12.65), "B": (40, 12.7), "C": (None, 12.5), "E": (40, 12.5)}
    stats += [
        make_stint("E"),
        make_stint("F"),
        *[
            make_stint(name, tm="TOT", g=g, pts=pts)
            for name, (g, pts) in totals.items()
        ],
    ]
    assert sorted(
        collect_rows(
            run(audits.check_total_rows, raw_season_stats=stats).drop("season")
        )
    ) == [
        ("A", 2, 40, 40, 12.5, 12.65, "agree"),
        ("B", 2, 40, 40, 12.5, 12.7, "points_differ"),
        ("C", 2, 40, None, 12.5, 12.5, "games_differ"),
        ("D", 2, 40, None, 12.5, None, "total_missing"),
        ("E", 1, 20, 40, 10.0, 12.5, "stints_missing"),
    ]


def test_validates_adjusted_salaries_against_median_inflation_factor(run):
    adjusted_salaries = {"A": 2000, "B": 2000, "C": 2003, "D": 1000, "E": None}
    rows = [
        salary(name, 1000, amount) for name, amount in adjusted_salaries.items()
    ] + [salary("F", 0), salary("G", 5, None, 1)]
    assert sorted(
        collect_rows(run(audits.check_inflation_adjustments, raw_salaries=rows))
    ) == [
        ("D", 2019, 1000, 1000, 2.0, 2000.0, "out_of_line"),
        ("E", 2019, 1000, None, 2.0, 2000.0, "missing"),
        ("G", 1, 5, None, None, None, "missing"),
    ]


def test_identity_resolution_merges_spelling_variants_and_separates_namesakes(run):
    stats = [
        make_stint("Zoë Lee*", 2000),
        make_stint("Zoe Lee", 2001),
        make_stint("Zoe Lee", 2011, tm="BBB"),
        make_stint("Al", age=None),
    ]
    lines = [
        line(0, player_name="Zoe Lee", season=2006, team="BBB"),
        line(0, player_name="Zoe Le", season=2011),
    ]
    salary_keys = [
        ("ZOE LEE", 2005),
        ("Zoe Lee", 2006),
        ("Zoe Lee", None),
        ("Zoe Le", 2012),
        ("23", 2000),
        (None, 2000),
    ]
    salaries = [salary(name, 1, season=season) for name, season in salary_keys]
    result = run(
        audits.resolve_player_identities,
        raw_box_scores=lines,
        raw_season_stats=stats,
        raw_salaries=salaries,
    )
    assert_same_rows(
        collect_rows(result),
        [
            ("stats", "Zoë Lee*", 2000, "AAA", "zoelee:1975", False),
            ("stats", "Zoe Lee", 2001, "AAA", "zoelee:1975", False),
            ("stats", "Zoe Lee", 2011, "BBB", "zoelee:1986", False),
            ("stats", "Al", 2019, "AAA", "al", False),
            ("box", "Zoe Lee", 2006, "BBB", "zoelee:1986", False),
            ("box", "Zoe Le", 2011, "AAA", "zoelee:1986", False),
            ("salary", "ZOE LEE", 2005, None, "zoelee:1975", False),
            ("salary", "Zoe Lee", 2006, None, "zoelee:1975", True),
            ("salary", "Zoe Lee", None, None, "zoelee:1975", True),
            ("salary", "Zoe Le", 2012, None, "zoele", False),
            ("salary", "23", 2000, None, None, False),
            ("salary", None, 2000, None, None, False),
        ],
    )


def test_history_tracks_line_through_duplicates_deletion_and_reinsertion(
    spark, tmp_path
):
    def make_timestamp(day):
        return datetime(2020, 1, day)

    filings = [
        (5, 1, "10"),
        (6, 2, "11"),
        (4, 3, "10.0"),
        (3, 4, "12"),
        (2, 4, "13"),
        (1, 8, "14"),
    ]
    lines = [
        line(row_idx, filed_at=make_timestamp(day), pts=points)
        for row_idx, day, points in filings
    ]
    fixes = [
        make_fix(1, "upsert", 5, pts="13"),
        make_fix(3, "delete", 7),
        make_fix(2, "upsert", 7),
        make_fix(4, "upsert", 9, pts="13"),
    ]
    data_dir = write_tables(
        tmp_path / "data", {"raw_box_scores": lines, "box_score_fixes": fixes * 2}
    )
    history_df = maintenance.box_score_history(spark, data_dir, str(tmp_path))
    assert sorted(
        collect_rows(
            history_df.select(
                "version_no", "points", "valid_from", "valid_to", "fix_id"
            )
        )
    ) == [
        (1, 10, make_timestamp(1), make_timestamp(4), None),
        (2, 13, make_timestamp(4), make_timestamp(7), None),
        (3, 13, make_timestamp(9), None, 4),
    ]
    for day, expected_versions in {4: [2], 7: [], 31: [3]}.items():
        snapshot_df = maintenance.box_scores_as_of(
            spark, str(tmp_path), str(make_timestamp(day))
        )
        assert [row.version_no for row in snapshot_df.collect()] == expected_versions
