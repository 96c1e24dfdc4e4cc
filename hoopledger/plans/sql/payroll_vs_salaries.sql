-- uses: team_payrolls, prorated_stint_salaries
SELECT
    season, team, payroll, coalesce(paid_players, 0) AS paid_players, salary_total,
    top_salary / salary_total AS top_share,
    if(payroll > 0, salary_total / payroll, NULL) AS covered_share
FROM team_payrolls
FULL JOIN (
    SELECT season, team, count(*) AS paid_players, sum(stint_salary) AS salary_total, max(stint_salary) AS top_salary
    FROM prorated_stint_salaries
    WHERE salary > 0 AND team IS NOT NULL
    GROUP BY ALL
) USING (season, team)
