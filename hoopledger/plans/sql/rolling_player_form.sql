-- uses: numbered_games
SELECT
    player_name, game_id, game_date, game_no, points,
    (game_date - lag(game_date) OVER career)::INT AS days_since_last,
    avg(points) OVER (career ROWS 9 PRECEDING) AS points_last10,
    avg(minutes) OVER (career ROWS 9 PRECEDING) AS minutes_last10,
    (sum(coalesce(points, 0)) OVER career)::BIGINT AS career_points,
    points IS NOT NULL
        AND (points <= max(points) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
        AS is_career_high
FROM numbered_games
WINDOW career AS (PARTITION BY player_name ORDER BY game_no)
