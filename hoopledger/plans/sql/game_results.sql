-- uses: team_game_totals
SELECT
    game_id, h.season, h.game_date, h.team AS home_team, a.team AS away_team,
    h.points AS home_points, a.points AS away_points, h.points - a.points AS margin, h.won AS home_won
FROM team_game_totals AS h
JOIN team_game_totals AS a USING (game_id)
WHERE h.is_home AND NOT a.is_home AND margin IS NOT NULL
  AND game_id IN (SELECT game_id FROM team_game_totals GROUP BY game_id HAVING count(*) = 2)
