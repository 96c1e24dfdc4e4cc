"""Possession-based efficiency metrics for teams and players.

These metrics require turnovers and offensive and defensive rebounds, so seasons that did not record them yield no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics.views import STINT_KEY, TEAM_SEASON_KEY
from hoopledger.functions.measures import estimate_plays, safe_divide
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.joins import prepare_skew_join_lookup
from hoopledger.operators.ranking import filter_top_ranks
from hoopledger.scratch import materialize

PLAYERS_ON_COURT = 5

# Weight of each statistic in the game score (Hollinger, 2002), in tenths of a point.
GAME_SCORE_TENTHS = {
    "points": 10,
    "fg_made": 4,
    "fg_attempted": -7,
    "ft_made": 4,
    "ft_attempted": -4,
    "off_rebounds": 7,
    "def_rebounds": 3,
    "assists": 7,
    "steals": 10,
    "blocks": 7,
    "turnovers": -10,
    "personal_fouls": -4,
}

_PLAY_STATS = ("fg_attempted", "ft_attempted", "turnovers")
_TEAM_GAME_STATS = (
    *_PLAY_STATS,
    "points",
    "fg_made",
    "fg3_made",
    "ft_made",
    "off_rebounds",
    "def_rebounds",
)


def compute_four_factors(lines: DataFrame) -> DataFrame:
    """Compute pace, ratings per 100 possessions and the Four Factors (Oliver, 2004) per season and team."""

    def estimate_possessions(totals: dict[str, Column]) -> Column:
        return (
            estimate_plays(*[totals[name] for name in _PLAY_STATS])
            - totals["off_rebounds"]
        )

    team, opponent = (
        {name: F.sum(f"{side}.{name}") for name in _TEAM_GAME_STATS}
        for side in ("own", "opponent")
    )
    # Both teams have the same number of possessions, so averaging their estimates is more accurate.
    possessions = (estimate_possessions(team) + estimate_possessions(opponent)) / 2
    return (
        _get_team_and_opponent_totals(lines)
        .groupBy("own.season", "own.team")
        .agg(
            F.count("*").alias("games"),
            (possessions / F.count("*")).alias("pace"),
            safe_divide(100 * team["points"], possessions).alias("offensive_rating"),
            safe_divide(100 * opponent["points"], possessions).alias(
                "defensive_rating"
            ),
            safe_divide(
                team["fg_made"] + team["fg3_made"] / 2, team["fg_attempted"]
            ).alias("efg_pct"),
            safe_divide(
                team["turnovers"], estimate_plays(*[team[name] for name in _PLAY_STATS])
            ).alias("turnover_pct"),
            safe_divide(
                team["off_rebounds"], team["off_rebounds"] + opponent["def_rebounds"]
            ).alias("off_rebound_pct"),
            safe_divide(team["ft_made"], team["fg_attempted"]).alias("free_throw_rate"),
        )
    )


def compute_usage_rates(lines: DataFrame) -> DataFrame:
    """Compute usage rate (the share of team plays a player ended while on court) and points per play for each stint.

    Five players share the plays, so the average ``usage_pct`` is 20.
    """
    stint_totals = materialize(
        lines.filter(all_not_null(*TEAM_SEASON_KEY, "points", *_PLAY_STATS))
        .groupBy(*STINT_KEY)
        .agg(
            F.count("*").alias("games"),
            F.sum("minutes").alias("minutes"),
            F.sum("points").alias("points"),
            estimate_plays(*map(F.sum, _PLAY_STATS)).alias("plays"),
        )
    )
    plays_per_minute = safe_divide(F.sum("plays"), F.sum("minutes") / PLAYERS_ON_COURT)
    team_tempos = stint_totals.groupBy(*TEAM_SEASON_KEY).agg(
        plays_per_minute.alias("team_tempo")
    )
    return (
        stint_totals.filter(all_not_null("player_name"))
        .join(prepare_skew_join_lookup(team_tempos), TEAM_SEASON_KEY)
        .select(
            *STINT_KEY,
            "games",
            "minutes",
            "plays",
            safe_divide(
                100 * F.col("plays"), F.col("minutes") * F.col("team_tempo")
            ).alias("usage_pct"),
            safe_divide(F.col("points"), F.col("plays")).alias("points_per_play"),
        )
    )


def get_top_games(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's ``top_n`` lines by game score (a weighted sum of box-score statistics), including ties."""
    score_tenths = sum(
        F.col(name).cast("bigint") * weight
        for name, weight in GAME_SCORE_TENTHS.items()
    )
    output_columns = (
        "season",
        "player_name",
        "game_id",
        "game_date",
        "team",
        "points",
        "rebounds",
        "assists",
    )
    scored_lines = lines.select(
        *output_columns, (score_tenths / 10).alias("game_score")
    )
    eligible_lines = scored_lines.filter(
        all_not_null("season", "player_name", "game_id", "game_score")
    )
    return filter_top_ranks(
        eligible_lines, ["season"], "game_score", "game_rank", top_n
    )


def _get_team_and_opponent_totals(lines: DataFrame) -> DataFrame:
    """Return ``own`` and ``opponent`` totals per team and game, for games with exactly two teams and complete totals."""
    # fg3_made is null for seasons before the three-point line was introduced.
    team_totals = (
        lines.filter(all_not_null("game_id", "team"))
        .fillna({"fg3_made": 0})
        .groupBy("game_id", "team")
        .agg(
            F.min("season").alias("season"),
            *[F.sum(name).alias(name) for name in _TEAM_GAME_STATS],
        )
    )
    totals_struct = F.struct("team", "season", *_TEAM_GAME_STATS)
    games = team_totals.groupBy("game_id").agg(
        F.min(totals_struct).alias("first"),
        F.max(totals_struct).alias("second"),
        (
            (F.count("*") == 2) & F.bool_and(all_not_null("season", *_TEAM_GAME_STATS))
        ).alias("complete"),
    )
    return games.filter("complete").selectExpr(
        "stack(2, first, second, second, first) AS (own, opponent)"
    )
