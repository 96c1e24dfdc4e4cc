-- uses: clean_box_scores
WITH
lines AS (FROM clean_box_scores WHERE player_name IS NOT NULL AND season IS NOT NULL AND team IS NOT NULL),
last_squads AS (SELECT DISTINCT player_name, team, season::BIGINT + 1 AS season, true AS stayed FROM lines)
SELECT
    lines.season, team,
    count(DISTINCT player_name) AS players,
    count(DISTINCT player_name) FILTER (stayed) AS returning_players,
    coalesce(sum(minutes) FILTER (stayed), 0) / sum(minutes) AS returning_minutes_share
FROM lines
JOIN (SELECT DISTINCT team, season FROM last_squads) USING (team, season)
LEFT JOIN last_squads USING (player_name, team, season)
GROUP BY ALL
