-- uses: box_score_numbers
SELECT
    TRY_CAST(trunc(season) AS INT) AS season,
    game_id, player_name, team, game_date, matchup,
    wl AS win_loss,
    mins::DOUBLE AS minutes,
    TRY_CAST(trunc(fgm) AS INT) AS fg_made,
    TRY_CAST(trunc(fga) AS INT) AS fg_attempted,
    fg_pct::DOUBLE AS fg_pct,
    TRY_CAST(trunc(fg3m) AS INT) AS fg3_made,
    TRY_CAST(trunc(fg3a) AS INT) AS fg3_attempted,
    fg3_pct::DOUBLE AS fg3_pct,
    TRY_CAST(trunc(ftm) AS INT) AS ft_made,
    TRY_CAST(trunc(fta) AS INT) AS ft_attempted,
    ft_pct::DOUBLE AS ft_pct,
    TRY_CAST(trunc(oreb) AS INT) AS off_rebounds,
    TRY_CAST(trunc(dreb) AS INT) AS def_rebounds,
    TRY_CAST(trunc(reb) AS INT) AS rebounds,
    TRY_CAST(trunc(ast) AS INT) AS assists,
    TRY_CAST(trunc(stl) AS INT) AS steals,
    TRY_CAST(trunc(blk) AS INT) AS blocks,
    TRY_CAST(trunc(tov) AS INT) AS turnovers,
    TRY_CAST(trunc(pf) AS INT) AS personal_fouls,
    TRY_CAST(trunc(pts) AS INT) AS points,
    TRY_CAST(trunc(plus_minus) AS INT) AS plus_minus,
    row_idx, filed_at, fix_id, issued_at, fix_kind
FROM box_score_numbers
