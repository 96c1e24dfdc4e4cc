"""Schemas of the four exports: CSV headers, raw and cleaned column names, and data types."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopledger.functions.parsing import (
    parse_date,
    parse_dollars,
    parse_double,
    parse_integer,
)

ROW_INDEX = "row_idx"


@dataclass(frozen=True)
class Field:
    """Mapping from a CSV ``heading`` to its ``raw`` string column and its cleaned column ``name``."""

    heading: str
    raw: str
    name: str
    parser: Callable[[str], Column] = F.col

    def typed(self) -> Column:
        return self.parser(self.raw)


@dataclass(frozen=True)
class Layout:
    """Schema of one export. ``key`` lists the cleaned columns that identify a row, or is empty to keep duplicates."""

    dataset: str
    raw_table: str
    file_pattern: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    def field(self, name: str) -> Field:
        return next(field for field in self.fields if field.name == name)

    def typed_columns(self, *names: str) -> list[Column]:
        """Return the given columns (all by default), parsed and aliased to their cleaned names."""
        return [
            field.typed().alias(field.name)
            for field in (map(self.field, names) if names else self.fields)
        ]


BOX_SCORES = Layout(
    dataset="player_box_scores",
    raw_table="raw_box_scores",
    file_pattern="*Box Score*.csv*",
    # game_id comes first because exports are already nearly sorted by it, which makes sorting by key cheaper.
    key=("game_id", "player_name"),
    fields=(
        Field("Season", "season", "season", parse_integer),
        Field("Game_ID", "game_id", "game_id"),
        Field("PLAYER_NAME", "player_name", "player_name"),
        Field("Team", "team", "team"),
        Field("GAME_DATE", "game_date", "game_date", parse_date),
        Field("MATCHUP", "matchup", "matchup"),
        Field("WL", "wl", "win_loss"),
        Field("MIN", "mins", "minutes", parse_double),
        Field("FGM", "fgm", "fg_made", parse_integer),
        Field("FGA", "fga", "fg_attempted", parse_integer),
        Field("FG_PCT", "fg_pct", "fg_pct", parse_double),
        Field("FG3M", "fg3m", "fg3_made", parse_integer),
        Field("FG3A", "fg3a", "fg3_attempted", parse_integer),
        Field("FG3_PCT", "fg3_pct", "fg3_pct", parse_double),
        Field("FTM", "ftm", "ft_made", parse_integer),
        Field("FTA", "fta", "ft_attempted", parse_integer),
        Field("FT_PCT", "ft_pct", "ft_pct", parse_double),
        Field("OREB", "oreb", "off_rebounds", parse_integer),
        Field("DREB", "dreb", "def_rebounds", parse_integer),
        Field("REB", "reb", "rebounds", parse_integer),
        Field("AST", "ast", "assists", parse_integer),
        Field("STL", "stl", "steals", parse_integer),
        Field("BLK", "blk", "blocks", parse_integer),
        Field("TOV", "tov", "turnovers", parse_integer),
        Field("PF", "pf", "personal_fouls", parse_integer),
        Field("PTS", "pts", "points", parse_integer),
        Field("PLUS_MINUS", "plus_minus", "plus_minus", parse_integer),
    ),
)

SEASON_STATS = Layout(
    dataset="player_season_stats",
    raw_table="raw_season_stats",
    file_pattern="*Player Stats*.csv*",
    key=("player_name", "season", "team"),
    fields=(
        Field("Season", "season", "season", parse_integer),
        Field("Player", "player", "player_name"),
        Field("Pos", "pos", "position"),
        Field("Age", "age", "age", parse_integer),
        Field("Tm", "tm", "team"),
        Field("G", "g", "games_played", parse_integer),
        Field("GS", "gs", "games_started", parse_integer),
        Field("MP", "mp", "minutes_played", parse_double),
        Field("FG", "fg", "fg_made", parse_double),
        Field("FGA", "fga", "fg_attempted", parse_double),
        Field("FG%", "fg_pct", "fg_pct", parse_double),
        Field("3P", "fg3", "fg3_made", parse_double),
        Field("3PA", "fg3a", "fg3_attempted", parse_double),
        Field("3P%", "fg3_pct", "fg3_pct", parse_double),
        Field("2P", "fg2", "fg2_made", parse_double),
        Field("2PA", "fg2a", "fg2_attempted", parse_double),
        Field("2P%", "fg2_pct", "fg2_pct", parse_double),
        Field("eFG%", "efg_pct", "efg_pct", parse_double),
        Field("FT", "ft", "ft_made", parse_double),
        Field("FTA", "fta", "ft_attempted", parse_double),
        Field("FT%", "ft_pct", "ft_pct", parse_double),
        Field("ORB", "orb", "off_rebounds", parse_double),
        Field("DRB", "drb", "def_rebounds", parse_double),
        Field("TRB", "trb", "total_rebounds", parse_double),
        Field("AST", "ast", "assists", parse_double),
        Field("STL", "stl", "steals", parse_double),
        Field("BLK", "blk", "blocks", parse_double),
        Field("TOV", "tov", "turnovers", parse_double),
        Field("PF", "pf", "personal_fouls", parse_double),
        Field("PTS", "pts", "points", parse_double),
    ),
)

SALARIES = Layout(
    dataset="player_salaries",
    raw_table="raw_salaries",
    file_pattern="*Salaries*.csv*",
    key=("player_name", "season"),
    fields=(
        Field("playerName", "player_name", "player_name"),
        Field("seasonStartYear", "season_start_year", "season", parse_integer),
        Field("salary", "salary", "salary", parse_dollars),
        Field(
            "inflationAdjSalary",
            "inflation_adj_salary",
            "salary_inflation_adj",
            parse_dollars,
        ),
    ),
)

PAYROLL = Layout(
    dataset="team_payroll",
    raw_table="raw_payroll",
    file_pattern="*Payroll*.csv*",
    key=(),
    fields=(
        Field("team", "team", "team_name"),
        Field("seasonStartYear", "season_start_year", "season", parse_integer),
        Field("payroll", "payroll", "payroll", parse_dollars),
        Field(
            "inflationAdjPayroll",
            "inflation_adj_payroll",
            "payroll_inflation_adj",
            parse_dollars,
        ),
    ),
)

LAYOUTS = (BOX_SCORES, SEASON_STATS, SALARIES, PAYROLL)
