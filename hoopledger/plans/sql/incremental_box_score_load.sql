-- uses: typed_box_scores
WITH played AS (
    SELECT
        season,
        row_idx = min(row_idx) OVER line AS is_after,
        row_idx IS NOT DISTINCT FROM min(row_idx) FILTER (filed_at < TIMESTAMP '2016-01-01') OVER line AS is_before
    FROM typed_box_scores
    WHERE minutes > 0
    WINDOW line AS (PARTITION BY player_name, game_id)
)
SELECT
    season,
    count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (is_after AND NOT is_before) AS rows_added,
    count(*) FILTER (is_before AND NOT is_after) AS rows_removed,
    count(*) FILTER (is_after) AS rows_after
FROM played
WHERE is_before OR is_after
GROUP BY season
