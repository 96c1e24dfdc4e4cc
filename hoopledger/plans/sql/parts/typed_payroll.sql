SELECT
    team AS team_name,
    TRY_CAST(trunc(season) AS INT) AS season,
    TRY_CAST(trunc(nominal) AS BIGINT) AS payroll,
    TRY_CAST(trunc(adjusted) AS BIGINT) AS payroll_inflation_adj,
    row_idx
FROM (
    SELECT row_idx, team, TRY_CAST(regexp_extract(
        COLUMNS('season|nominal|adjusted'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DECIMAL(38, 18))
    FROM (
        SELECT row_idx, team, season_start_year AS season,
               translate(payroll, '$,', '') AS nominal, translate(inflation_adj_payroll, '$,', '') AS adjusted
        FROM raw_payroll
    )
)
