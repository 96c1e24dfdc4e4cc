-- uses: clean_box_scores
SELECT
    *,
    100 * ppg / nullif(avg(ppg) OVER field, 0) AS scoring_index,
    CASE WHEN min(ppg) OVER field < max(ppg) OVER field
         THEN (ppg - avg(ppg) OVER field) / stddev_pop(ppg) OVER field END AS z_score,
    cume_dist() OVER (field ORDER BY ppg) AS percentile
FROM (
    SELECT player_name, season, count(*) AS games, sum(points) / count(*) AS ppg
    FROM clean_box_scores
    WHERE player_name IS NOT NULL AND season IS NOT NULL AND points IS NOT NULL
    GROUP BY ALL
    HAVING games >= 20
)
WINDOW field AS (PARTITION BY season)
