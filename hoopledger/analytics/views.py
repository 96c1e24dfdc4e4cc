"""The five standard performance and salary views.

Each view is defined once, as a Spark SQL template with ``{placeholders}`` for its inputs. The same template backs
both the DataFrame function and the named catalog view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopledger.functions.rounding import rounded_mean_sql, rounded_quotient_sql
from hoopledger.operators.joins import prepare_skew_join_lookup

CAREER_MIN_GAMES = 50
# Minimum games and minutes per game for a stint to count as regular and qualify for salary comparisons.
REGULAR_MIN_GAMES = 20
REGULAR_MIN_MINUTES = 10

# A stint is one player with one team in one season.
STINT_KEY = ("player_name", "season", "team")
PLAYER_SEASON_KEY = ["player_name", "season"]
TEAM_SEASON_KEY = ["season", "team"]

# Box score columns required by the season averages and league trends, for jobs that persist only those columns.
_COMMON_INPUTS = (
    "player_name",
    "season",
    "points",
    "rebounds",
    "assists",
    "fg_pct",
    "fg3_pct",
    "true_shooting_pct",
)
LEAGUE_TREND_INPUTS = (*_COMMON_INPUTS, "fg3_attempted")
SEASON_AVERAGE_INPUTS = (
    *_COMMON_INPUTS,
    *(
        "team",
        "minutes",
        "steals",
        "blocks",
        "turnovers",
        "ft_pct",
        "pts_per36",
        "plus_minus",
    ),
)

COUNTING_STATS = (
    "points",
    "rebounds",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "plus_minus",
    "fg3_attempted",
)
# League trend averages: output column -> (source column, decimal places).
LEAGUE_MEANS = {
    "league_avg_ppg": ("points", 1),
    "league_avg_rpg": ("rebounds", 1),
    "league_avg_apg": ("assists", 1),
    "league_avg_fg_pct": ("fg_pct", 3),
    "league_avg_fg3_pct": ("fg3_pct", 3),
    "league_avg_fg3a": ("fg3_attempted", 1),
    "league_avg_ts_pct": ("true_shooting_pct", 3),
}


def _mean_sql(stat: str, digits: int) -> str:
    return rounded_mean_sql(stat, digits, whole=stat in COUNTING_STATS)


# Shooting percentages are averages of the per-game percentages, not ratios of totals.
SEASON_AVERAGES_SQL = f"""
SELECT
    player_name,
    season,
    team,
    count(*) AS games_played,
    {_mean_sql("minutes", 1)} AS mpg,
    {_mean_sql("points", 1)} AS ppg,
    {_mean_sql("rebounds", 1)} AS rpg,
    {_mean_sql("assists", 1)} AS apg,
    {_mean_sql("steals", 1)} AS spg,
    {_mean_sql("blocks", 1)} AS bpg,
    {_mean_sql("turnovers", 1)} AS tpg,
    {_mean_sql("fg_pct", 3)} AS fg_pct,
    {_mean_sql("fg3_pct", 3)} AS fg3_pct,
    {_mean_sql("ft_pct", 3)} AS ft_pct,
    {_mean_sql("true_shooting_pct", 3)} AS ts_pct,
    {_mean_sql("pts_per36", 1)} AS pts_per36,
    {_mean_sql("plus_minus", 1)} AS avg_plus_minus,
    sum(points) AS total_points,
    sum(rebounds) AS total_rebounds,
    sum(assists) AS total_assists
FROM {{player_box_scores}}
GROUP BY ALL
"""

CAREERS_SQL = f"""
SELECT
    player_name,
    min(season) AS first_season,
    max(season) AS last_season,
    count(DISTINCT season) AS seasons_played,
    count(*) AS career_games,
    sum(points) AS career_points,
    sum(rebounds) AS career_rebounds,
    sum(assists) AS career_assists,
    {_mean_sql("points", 1)} AS career_ppg,
    {_mean_sql("rebounds", 1)} AS career_rpg,
    {_mean_sql("assists", 1)} AS career_apg,
    {_mean_sql("true_shooting_pct", 3)} AS career_ts_pct
FROM {{player_box_scores}}
GROUP BY ALL
HAVING career_games >= {{career_games}}
"""

# Averages are per player-game, not per team-game.
LEAGUE_TRENDS_SQL = f"""
SELECT
    season,
    count(DISTINCT player_name) AS total_players,
    count(*) AS total_game_entries,
    {", ".join(f"{_mean_sql(*mean)} AS {name}" for name, mean in LEAGUE_MEANS.items())}
FROM {{player_box_scores}}
GROUP BY ALL
ORDER BY season NULLS FIRST
"""

# A traded player's full salary is repeated on each stint, not prorated.
STATS_WITH_SALARY_SQL = f"""
SELECT
    player_name, season, team, games_played, mpg, ppg, rpg, apg, ts_pct, avg_plus_minus,
    salary, salary_inflation_adj,
    {rounded_quotient_sql("salary", "total_points", 0, "bigint")} AS cost_per_point,
    {rounded_quotient_sql("bigint(rint(ppg * 1e6))", "salary", 2, "bigint")} AS ppg_per_million
FROM {{v_player_season_averages}}
JOIN {{player_salaries}} USING (player_name, season)
"""

# Season stats are already per-game averages, so the columns are only renamed.
REGULAR_STINTS_SQL = """
SELECT
    player_name, season, team, position, age, games_played,
    minutes_played AS mpg,
    points AS ppg,
    total_rebounds AS rpg,
    assists AS apg,
    steals AS spg,
    blocks AS bpg,
    fg_pct, fg3_pct, ft_pct, efg_pct
FROM {player_season_stats}
WHERE games_played >= {regular_games} AND minutes_played >= {regular_minutes}
"""

PAID_STINTS_SQL = f"""
SELECT stint.*, pay.salary_inflation_adj AS salary
FROM ({REGULAR_STINTS_SQL}) AS stint
JOIN {{player_salaries}} AS pay USING (player_name, season)
WHERE pay.salary_inflation_adj > 0
"""

# Listed in dependency order: a view may reference earlier views.
CATALOG_VIEWS = {
    "v_player_season_averages": SEASON_AVERAGES_SQL,
    "v_player_careers": CAREERS_SQL,
    "v_league_trends": LEAGUE_TRENDS_SQL,
    "v_player_stats_with_salary": STATS_WITH_SALARY_SQL,
    "v_ml_salary_training": f"SELECT * EXCEPT (team) FROM ({PAID_STINTS_SQL})",
}


def get_view_definitions(namespace: str) -> dict[str, str]:
    """Return each view's SQL keyed by view name, with table and view references qualified by ``namespace``."""
    relations = (
        "player_box_scores",
        "player_season_stats",
        "player_salaries",
        *CATALOG_VIEWS,
    )
    template_params = {name: f"{namespace}.{name}" for name in relations} | {
        "career_games": CAREER_MIN_GAMES,
        "regular_games": REGULAR_MIN_GAMES,
        "regular_minutes": REGULAR_MIN_MINUTES,
    }
    return {name: sql.format(**template_params) for name, sql in CATALOG_VIEWS.items()}


def season_averages(box_scores: DataFrame) -> DataFrame:
    """Compute per-game averages and totals for each stint from cleaned box scores."""
    return box_scores.sparkSession.sql(
        SEASON_AVERAGES_SQL, player_box_scores=box_scores
    )


def compute_career_stats(
    box_scores: DataFrame, min_games: int = CAREER_MIN_GAMES
) -> DataFrame:
    """Compute career span, totals and averages for players with at least ``min_games`` games.

    Players who share a name are aggregated together.
    """
    return box_scores.sparkSession.sql(
        CAREERS_SQL, player_box_scores=box_scores, career_games=min_games
    )


def league_trends(box_scores: DataFrame) -> DataFrame:
    """Compute league-wide scoring, rebounding, assist and shooting averages per season."""
    return box_scores.sparkSession.sql(LEAGUE_TRENDS_SQL, player_box_scores=box_scores)


def join_stats_with_salary(averages: DataFrame, salaries: DataFrame) -> DataFrame:
    """Join stint averages to salaries and derive cost per point and PPG per million from the nominal salary."""
    return averages.sparkSession.sql(
        STATS_WITH_SALARY_SQL,
        v_player_season_averages=averages,
        player_salaries=prepare_skew_join_lookup(salaries),
    )


def get_regular_stints(
    stats: DataFrame,
    min_games: int = REGULAR_MIN_GAMES,
    min_minutes: float = REGULAR_MIN_MINUTES,
) -> DataFrame:
    """Return stints that meet the games and minutes thresholds, with columns renamed for the salary models."""
    return stats.sparkSession.sql(
        REGULAR_STINTS_SQL,
        player_season_stats=stats,
        regular_games=min_games,
        regular_minutes=min_minutes,
    )


def get_paid_stints(
    stats: DataFrame,
    salaries: DataFrame,
    min_games: int = REGULAR_MIN_GAMES,
    min_minutes: float = REGULAR_MIN_MINUTES,
) -> DataFrame:
    """Return regular stints with a positive inflation-adjusted salary, aliased as ``salary``."""
    return stats.sparkSession.sql(
        PAID_STINTS_SQL,
        player_season_stats=stats,
        player_salaries=prepare_skew_join_lookup(salaries),
        regular_games=min_games,
        regular_minutes=min_minutes,
    )
