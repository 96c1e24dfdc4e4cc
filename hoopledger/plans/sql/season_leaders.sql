-- uses: clean_box_scores
SELECT *, (rank() OVER (PARTITION BY season, category ORDER BY per_game DESC))::INT AS leader_rank
FROM (
    SELECT season, category, player_name, count(*) AS games, sum(amount)::BIGINT AS total, total / games AS per_game
    FROM clean_box_scores UNPIVOT (amount FOR category IN (points, rebounds, assists, steals, blocks))
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    GROUP BY season, category, player_name
    HAVING games >= 20
)
QUALIFY leader_rank <= 10
