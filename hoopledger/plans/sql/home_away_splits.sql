-- uses: clean_box_scores
SELECT
    player_name, season,
    count(*) FILTER (is_home) AS home_games,
    count(*) FILTER (NOT is_home) AS away_games,
    count(*) FILTER (is_home AND win_loss = 'W') AS home_wins,
    count(*) FILTER (NOT is_home AND win_loss = 'W') AS away_wins,
    avg(points) FILTER (is_home) AS home_ppg,
    avg(points) FILTER (NOT is_home) AS away_ppg,
    avg(true_shooting_pct) FILTER (is_home) AS home_ts_pct,
    avg(true_shooting_pct) FILTER (NOT is_home) AS away_ts_pct
FROM clean_box_scores
WHERE player_name IS NOT NULL AND season IS NOT NULL
GROUP BY ALL
