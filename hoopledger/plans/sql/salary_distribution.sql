-- uses: clean_salaries
WITH amounts AS (
    SELECT season, salary_inflation_adj AS amount FROM clean_salaries WHERE season IS NOT NULL AND amount > 0
)
SELECT
    season,
    count(*) AS players,
    sum(amount)::BIGINT AS total_salary,
    avg(amount) AS mean_salary,
    quantile_cont(amount::DOUBLE, 0.1) AS p10,
    quantile_cont(amount::DOUBLE, 0.5) AS median,
    quantile_cont(amount::DOUBLE, 0.9) AS p90,
    max(amount) AS max_salary,
    any_value(differences) / (2 * players * sum(amount)) AS gini
FROM amounts
JOIN (
    SELECT season, sum(abs(a.amount - b.amount)) AS differences
    FROM amounts AS a JOIN amounts AS b USING (season)
    GROUP BY season
) USING (season)
GROUP BY season
