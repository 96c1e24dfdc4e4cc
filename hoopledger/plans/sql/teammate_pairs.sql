-- uses: clean_box_scores
SELECT
    a.player_name AS player_a,
    b.player_name AS player_b,
    count(*) AS games,
    count(*) FILTER (a.win_loss = 'W' AND b.win_loss = 'W') AS wins,
    sum(coalesce(a.points, 0)::BIGINT + coalesce(b.points, 0))::BIGINT AS combined_points,
    least(min(a.game_date), min(b.game_date)) AS first_date,
    greatest(max(a.game_date), max(b.game_date)) AS last_date
FROM clean_box_scores AS a
JOIN clean_box_scores AS b USING (game_id, team)
WHERE a.player_name < b.player_name
GROUP BY ALL
HAVING games >= 50
