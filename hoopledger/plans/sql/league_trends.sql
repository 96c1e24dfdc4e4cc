-- uses: clean_box_scores
SELECT
    season,
    count(DISTINCT player_name) AS total_players,
    count(*) AS total_game_entries,
    round(avg(points)::DECIMAL(30, 12), 1)::DOUBLE AS league_avg_ppg,
    round(avg(rebounds)::DECIMAL(30, 12), 1)::DOUBLE AS league_avg_rpg,
    round(avg(assists)::DECIMAL(30, 12), 1)::DOUBLE AS league_avg_apg,
    round(avg(fg_pct)::DECIMAL(30, 12), 3)::DOUBLE AS league_avg_fg_pct,
    round(avg(fg3_pct)::DECIMAL(30, 12), 3)::DOUBLE AS league_avg_fg3_pct,
    round(avg(fg3_attempted)::DECIMAL(30, 12), 1)::DOUBLE AS league_avg_fg3a,
    round(avg(true_shooting_pct)::DECIMAL(30, 12), 3)::DOUBLE AS league_avg_ts_pct
FROM clean_box_scores
GROUP BY ALL
