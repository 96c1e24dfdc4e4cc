-- uses: team_spending_efficiency
WITH ranked AS (
    SELECT
        season, payroll, win_pct,
        rank() OVER (PARTITION BY season ORDER BY payroll)
            + (count(*) OVER (PARTITION BY season, payroll) - 1) / 2 AS payroll_rank,
        rank() OVER (PARTITION BY season ORDER BY win_pct)
            + (count(*) OVER (PARTITION BY season, win_pct) - 1) / 2 AS win_rank
    FROM team_spending_efficiency
    WHERE payroll > 0 AND win_pct IS NOT NULL
)
SELECT
    season,
    count(*) AS teams,
    CASE WHEN teams >= 3 AND count(DISTINCT payroll) > 1 AND count(DISTINCT win_pct) > 1
         THEN corr(payroll, win_pct) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(payroll_rank, win_rank) END AS spearman,
    CASE WHEN teams >= 3 AND count(DISTINCT payroll) > 1
         THEN regr_slope(win_pct, payroll / 1e6) END AS win_pct_per_million
FROM ranked
GROUP BY season
