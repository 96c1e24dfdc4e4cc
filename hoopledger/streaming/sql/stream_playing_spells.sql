-- uses: typed_box_scores
WITH
days AS (
    SELECT DISTINCT player_name, game_date
    FROM typed_box_scores
    WHERE minutes > 0 AND player_name IS NOT NULL AND game_date IS NOT NULL
),
openings AS (
    FROM days QUALIFY (game_date - lag(game_date) OVER (PARTITION BY player_name ORDER BY game_date) <= 21) IS NOT TRUE
)
SELECT d.player_name, o.game_date AS first_day, max(d.game_date) AS last_day, count(*) AS playing_days
FROM days AS d
ASOF JOIN openings AS o ON d.player_name = o.player_name AND d.game_date >= o.game_date
GROUP BY ALL
