-- uses: clean_box_scores
SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY game_date, game_id) AS game_no
FROM clean_box_scores
WHERE player_name IS NOT NULL AND game_id IS NOT NULL AND game_date IS NOT NULL
