WITH
cells AS (
    SELECT 'raw_box_scores' AS table_name, column_name, cell
    FROM raw_box_scores UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_idx, filed_at))))
    UNION ALL SELECT 'raw_season_stats', column_name, cell
    FROM raw_season_stats UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_idx))))
    UNION ALL SELECT 'raw_salaries', column_name, cell
    FROM raw_salaries UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_idx))))
    UNION ALL SELECT 'raw_payroll', column_name, cell
    FROM raw_payroll UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_idx))))
),
classified AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(cell, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS whole,
        regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS numeral
    FROM cells
)
SELECT
    table_name, column_name,
    count(*) - count(cell) AS null_cells,
    count(whole) AS integer_cells,
    count(*) FILTER (numeral AND whole IS NULL) AS decimal_cells,
    count(*) FILTER (NOT numeral) AS text_cells,
    CASE WHEN text_cells > 0 OR count(cell) = 0 THEN 'string'
         WHEN decimal_cells > 0 THEN 'double'
         WHEN count(TRY_CAST(whole AS INT)) < integer_cells THEN 'bigint'
         ELSE 'int' END AS inferred_type
FROM classified
GROUP BY table_name, column_name
