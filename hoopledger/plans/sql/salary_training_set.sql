-- uses: clean_season_stats, clean_salaries
SELECT
    player_name, season, position, age, games_played,
    minutes_played AS mpg, points AS ppg, total_rebounds AS rpg, assists AS apg, steals AS spg, blocks AS bpg,
    fg_pct, fg3_pct, ft_pct, efg_pct, salary_inflation_adj AS salary
FROM clean_season_stats
JOIN clean_salaries USING (player_name, season)
WHERE games_played >= 20 AND minutes_played >= 10 AND salary_inflation_adj > 0
