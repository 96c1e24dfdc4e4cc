-- uses: typed_payroll
SELECT DISTINCT ON (season, team) season, team, team_name, payroll, payroll_inflation_adj
FROM typed_payroll JOIN team_directory USING (team_name)
WHERE payroll IS NOT NULL AND season IS NOT NULL
ORDER BY row_idx
