-- uses: player_stats_with_salary
SELECT player_name, season, team, ppg, salary, ppg_per_million,
       (rank() OVER (PARTITION BY season ORDER BY ppg_per_million DESC))::INT AS value_rank
FROM player_stats_with_salary
WHERE games_played >= 20 AND mpg >= 10 AND ppg_per_million IS NOT NULL
QUALIFY value_rank <= 10
