-- uses: clean_box_scores
SELECT *, rank() OVER (PARTITION BY season ORDER BY game_score DESC)::INT AS game_rank
FROM (
    SELECT
        season, player_name, game_id, game_date, team, points, rebounds, assists,
        (points + 0.4 * fg_made - 0.7 * fg_attempted - 0.4 * (ft_attempted::BIGINT - ft_made) + 0.7 * off_rebounds
         + 0.3 * def_rebounds + steals + 0.7 * assists + 0.7 * blocks - 0.4 * personal_fouls - turnovers
        )::DOUBLE AS game_score
    FROM clean_box_scores
)
WHERE season IS NOT NULL AND player_name IS NOT NULL AND game_id IS NOT NULL AND game_score IS NOT NULL
QUALIFY game_rank <= 10
