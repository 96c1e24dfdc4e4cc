-- uses: player_season_averages, player_careers, league_trends, player_stats_with_salary, salary_training_set
SELECT 'v_player_season_averages' AS view_name, count(*) AS row_count, 20 AS column_count FROM player_season_averages
UNION ALL SELECT 'v_player_careers', count(*), 12 FROM player_careers
UNION ALL SELECT 'v_league_trends', count(*), 10 FROM league_trends
UNION ALL SELECT 'v_player_stats_with_salary', count(*), 14 FROM player_stats_with_salary
UNION ALL SELECT 'v_ml_salary_training', count(*), 16 FROM salary_training_set
