-- uses: numbered_games
SELECT
    player_name,
    arg_min(game_id, game_no) AS first_game_id,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    count(*) AS games,
    sum(points)::BIGINT AS total_points
FROM (
    SELECT *, game_no - row_number() OVER (PARTITION BY player_name ORDER BY game_no) AS streak
    FROM numbered_games
    WHERE points >= 20
)
GROUP BY player_name, streak
HAVING games >= 3
