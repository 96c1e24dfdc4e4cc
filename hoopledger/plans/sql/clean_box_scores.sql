-- uses: typed_box_scores
SELECT DISTINCT ON (player_name, game_id) * EXCLUDE (row_idx, filed_at)
FROM typed_box_scores
WHERE minutes > 0
ORDER BY row_idx
