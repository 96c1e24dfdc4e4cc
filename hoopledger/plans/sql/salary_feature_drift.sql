-- uses: salary_training_set
WITH
cells AS (
    SELECT season, feature, value
    FROM (
        SELECT season, COLUMNS(* EXCLUDE (player_name, season, position, ft_pct))::DOUBLE
        FROM salary_training_set
        WHERE fg_pct IS NOT NULL AND fg3_pct IS NOT NULL AND efg_pct IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (season))))
),
seasons AS (
    SELECT season, feature, count(value) AS known_rows, count(*) - count(value) AS missing_rows,
           avg(value) AS season_mean
    FROM cells
    GROUP BY ALL
)
SELECT
    seasons.*,
    avg(value) AS earlier_mean,
    CASE WHEN min(value) < max(value) THEN (any_value(season_mean) - avg(value)) / stddev_pop(value) END AS shift
FROM seasons LEFT JOIN cells ON cells.feature = seasons.feature AND cells.season < seasons.season
GROUP BY ALL
