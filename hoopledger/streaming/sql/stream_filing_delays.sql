-- uses: typed_box_scores
SELECT
    date_trunc('week', filed_at)::DATE AS week_start,
    count(*) AS filed_lines,
    count(*) FILTER (minutes > 0) AS played_lines,
    count(*) - count(game_date) AS undated_lines,
    count(*) FILTER (filed_at::DATE - game_date > 2) AS late_lines,
    max(filed_at::DATE - game_date)::INT AS max_delay_days
FROM typed_box_scores
GROUP BY ALL
