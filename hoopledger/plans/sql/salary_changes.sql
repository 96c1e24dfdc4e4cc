-- uses: clean_salaries
SELECT
    player_name, season, salary,
    lag(season) OVER career AS previous_season,
    lag(salary) OVER career AS previous_salary,
    salary - previous_salary AS raise_amount,
    CASE WHEN salary_inflation_adj > 0 AND lag(salary_inflation_adj) OVER career > 0
         THEN salary_inflation_adj / lag(salary_inflation_adj) OVER career END AS real_ratio,
    (sum(salary) OVER career)::BIGINT AS earnings_to_date
FROM clean_salaries
WHERE player_name IS NOT NULL AND season IS NOT NULL
WINDOW career AS (PARTITION BY player_name ORDER BY season)
