-- uses: team_payrolls, team_standings
SELECT
    *,
    if(cost_per_win IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY cost_per_win))::INT AS efficiency_rank
FROM (
    SELECT
        team_payrolls.*, wins, win_pct,
        if(payroll > 0 AND wins > 0, payroll / wins, NULL) AS cost_per_win,
        if(payroll_inflation_adj > 0 AND wins > 0, payroll_inflation_adj / wins, NULL) AS adj_cost_per_win
    FROM team_payrolls JOIN team_standings USING (season, team)
)
