SELECT
    TRY_CAST(trunc(season) AS INT) AS season,
    player AS player_name,
    pos AS position,
    TRY_CAST(trunc(age) AS INT) AS age,
    tm AS team,
    TRY_CAST(trunc(g) AS INT) AS games_played,
    TRY_CAST(trunc(gs) AS INT) AS games_started,
    mp AS minutes_played,
    fg AS fg_made, fga AS fg_attempted, fg_pct,
    fg3 AS fg3_made, fg3a AS fg3_attempted, fg3_pct,
    fg2 AS fg2_made, fg2a AS fg2_attempted, fg2_pct, efg_pct,
    ft AS ft_made, fta AS ft_attempted, ft_pct,
    orb AS off_rebounds, drb AS def_rebounds, trb AS total_rebounds,
    ast AS assists, stl AS steals, blk AS blocks, tov AS turnovers, pf AS personal_fouls, pts AS points,
    row_idx
FROM (
    SELECT row_idx, player, pos, tm, TRY_CAST(regexp_extract(
        COLUMNS(* EXCLUDE (row_idx, player, pos, tm)), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE)
    FROM raw_season_stats
)
