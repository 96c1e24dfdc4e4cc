SELECT
    player_name,
    TRY_CAST(trunc(season) AS INT) AS season,
    TRY_CAST(trunc(nominal) AS BIGINT) AS salary,
    TRY_CAST(trunc(adjusted) AS BIGINT) AS salary_inflation_adj,
    row_idx
FROM (
    SELECT row_idx, player_name, TRY_CAST(regexp_extract(
        COLUMNS('season|nominal|adjusted'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DECIMAL(38, 18))
    FROM (
        SELECT row_idx, player_name, season_start_year AS season,
               translate(salary, '$,', '') AS nominal, translate(inflation_adj_salary, '$,', '') AS adjusted
        FROM raw_salaries
    )
)
