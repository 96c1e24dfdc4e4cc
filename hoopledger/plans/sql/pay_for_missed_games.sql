-- uses: clean_box_scores, clean_salaries
WITH
lines AS (FROM clean_box_scores WHERE season IS NOT NULL AND team IS NOT NULL AND game_id IS NOT NULL),
schedules AS (SELECT season, team, count(DISTINCT game_id) AS team_games FROM lines GROUP BY ALL),
stints AS (
    SELECT
        player_name, season, team,
        sum(count(*)) OVER (PARTITION BY player_name, season) AS season_games,
        count(*) / season_games AS part
    FROM lines
    GROUP BY player_name, season, team
)
SELECT
    season, team, team_games,
    count(*) AS paid_players,
    sum(part * greatest(team_games - season_games, 0)) AS missed_games,
    sum(salary * coalesce(part, 1)) AS salary_total,
    sum(if(team IS NULL, salary, salary * part * greatest(1 - season_games / team_games, 0))) AS idle_salary,
    idle_salary / salary_total AS idle_share
FROM clean_salaries
LEFT JOIN stints USING (player_name, season)
LEFT JOIN schedules USING (season, team)
WHERE salary > 0
GROUP BY season, team, team_games
