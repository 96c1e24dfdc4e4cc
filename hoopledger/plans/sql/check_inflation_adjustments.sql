-- uses: clean_salaries
SELECT
    *,
    salary * season_factor AS expected_inflation_adj,
    CASE WHEN salary_inflation_adj IS NULL THEN 'missing' ELSE 'out_of_line' END AS problem
FROM (
    SELECT *, median(salary_inflation_adj / salary) OVER (PARTITION BY season) AS season_factor
    FROM clean_salaries
    WHERE season IS NOT NULL AND salary > 0
)
WHERE salary_inflation_adj IS NULL
   OR abs(salary_inflation_adj - salary * season_factor) > abs(salary * season_factor) / 100 + abs(season_factor) + 1
