-- uses: typed_box_scores, typed_season_stats, typed_salaries, typed_payroll
WITH judged AS (
    SELECT 'raw_box_scores' AS table_name, row_idx, [player_name, game_id] AS row_key,
           CASE WHEN minutes IS NULL THEN 'no_minutes' WHEN minutes <= 0 THEN 'not_played' END AS refusal
    FROM typed_box_scores
    UNION ALL
    SELECT 'raw_season_stats', row_idx, [player_name, season::VARCHAR, team],
           CASE WHEN team IS NULL THEN 'no_team' WHEN team = 'TOT' THEN 'total_row' END
    FROM typed_season_stats
    UNION ALL
    SELECT 'raw_salaries', row_idx, [player_name, season::VARCHAR], if(salary IS NULL, 'no_amount', NULL)
    FROM typed_salaries
    UNION ALL
    SELECT 'raw_payroll', row_idx, [row_idx::VARCHAR], if(payroll IS NULL, 'no_amount', NULL)
    FROM typed_payroll
)
SELECT
    table_name, row_idx,
    coalesce(refusal, 'duplicate') AS reason,
    if(refusal IS NULL, min(row_idx) OVER (PARTITION BY table_name, row_key, refusal), NULL) AS kept_row_idx
FROM judged
QUALIFY kept_row_idx IS DISTINCT FROM row_idx
