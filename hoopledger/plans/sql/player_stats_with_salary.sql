-- uses: player_season_averages, clean_salaries
SELECT
    player_name, season, team, games_played, mpg, ppg, rpg, apg, ts_pct, avg_plus_minus, salary, salary_inflation_adj,
    CASE WHEN total_points > 0
         THEN (sign(salary) * ((2 * abs(salary::HUGEINT) + total_points) // (2 * total_points)))::DOUBLE
    END AS cost_per_point,
    CASE WHEN salary > 0
         THEN sign(ppg) * ((20000000 * round(abs(ppg) * 10)::HUGEINT + salary) // (2 * salary::HUGEINT)) / 100
    END AS ppg_per_million
FROM player_season_averages
JOIN clean_salaries USING (player_name, season)
