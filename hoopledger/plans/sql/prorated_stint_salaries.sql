-- uses: player_season_averages, clean_salaries
SELECT
    *,
    salary::DOUBLE * games_played / season_games AS stint_salary,
    if(total_points > 0, stint_salary / total_points, NULL) AS cost_per_point
FROM (
    SELECT player_name, season, team, games_played,
           (sum(games_played) OVER (PARTITION BY player_name, season))::BIGINT AS season_games, total_points, salary
    FROM player_season_averages JOIN clean_salaries USING (player_name, season)
)
