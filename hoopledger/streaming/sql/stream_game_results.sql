-- uses: team_game_totals, game_results
SELECT
    game_id, sides,
    CASE WHEN home_team IS NOT NULL THEN 'complete' WHEN sides = 1 THEN 'waiting' ELSE 'irregular' END AS status,
    home_team, away_team, home_points, away_points
FROM (SELECT game_id, count(*) AS sides FROM team_game_totals GROUP BY game_id)
LEFT JOIN game_results USING (game_id)
