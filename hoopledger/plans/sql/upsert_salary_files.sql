-- uses: clean_salaries, read_salary_files
WITH newest AS (
    SELECT DISTINCT ON (player_name, season) *
    FROM read_salary_files JOIN salary_files USING (file_name)
    WHERE player_name IS NOT NULL AND season IS NOT NULL AND salary IS NOT NULL
    ORDER BY delivered_at DESC, file_name DESC, line_no
)
SELECT
    player_name, season,
    coalesce(n.salary, o.salary) AS salary,
    if(n.salary IS NULL, o.salary_inflation_adj, n.salary_inflation_adj) AS salary_inflation_adj,
    CASE WHEN n.salary IS NULL THEN 'kept'
         WHEN o.salary IS NULL THEN 'inserted'
         WHEN n.salary = o.salary AND n.salary_inflation_adj IS NOT DISTINCT FROM o.salary_inflation_adj
         THEN 'confirmed'
         ELSE 'updated' END AS outcome,
    n.file_name AS source_file
FROM clean_salaries AS o
FULL JOIN newest AS n USING (player_name, season)
