-- uses: typed_salaries
SELECT DISTINCT ON (player_name, season) * EXCLUDE (row_idx)
FROM typed_salaries
WHERE salary IS NOT NULL
ORDER BY row_idx
