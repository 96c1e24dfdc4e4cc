-- uses: typed_box_scores
WITH cells AS (
    SELECT
        row_idx, column_name, cell,
        TRY_CAST(regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS number,
        if(column_name = 'mins' OR column_name LIKE '%pct', number, TRY_CAST(trunc(number) AS INT)) AS typed
    FROM raw_box_scores UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS('^(mins|fg.*|ft.*|.?reb|ast|stl|blk|tov|pf|pts|plus_minus)$'))
    )
)
SELECT
    season, column_name,
    count(*) - count(cell) AS missing,
    count(cell) - count(typed) AS unreadable,
    count(typed) AS readable,
    min(typed) AS lowest,
    max(typed) AS highest
FROM cells JOIN typed_box_scores USING (row_idx)
GROUP BY ALL
