-- uses: player_season_averages, clean_season_stats
SELECT
    player_name, season, team,
    b.games_played AS box_games, s.games_played AS stats_games, b.ppg AS box_ppg, s.points AS stats_ppg,
    CASE WHEN s.team IS NULL THEN 'box_only'
         WHEN b.team IS NULL THEN 'stats_only'
         WHEN box_games IS DISTINCT FROM stats_games THEN 'games_differ'
         WHEN (box_ppg IS NULL) <> (stats_ppg IS NULL) THEN 'points_differ'
         WHEN abs(box_ppg::DECIMAL(30, 10) - stats_ppg::DECIMAL(30, 10)) > 0.15 THEN 'points_differ'
         ELSE 'agree' END AS status
FROM player_season_averages AS b
FULL JOIN clean_season_stats AS s USING (player_name, season, team)
WHERE player_name IS NOT NULL AND season IS NOT NULL AND team IS NOT NULL
