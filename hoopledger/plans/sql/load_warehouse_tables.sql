-- uses: clean_box_scores, clean_season_stats, clean_salaries, clean_payroll
SELECT 'player_box_scores' AS table_name, count(*) AS row_count FROM clean_box_scores
UNION ALL SELECT 'player_season_stats', count(*) FROM clean_season_stats
UNION ALL SELECT 'player_salaries', count(*) FROM clean_salaries
UNION ALL SELECT 'team_payroll', count(*) FROM clean_payroll
