-- uses: clean_box_scores, typed_fixes
WITH standing AS (
    SELECT DISTINCT ON (player_name, game_id) * FROM typed_fixes ORDER BY issued_at DESC, fix_id DESC
)
SELECT * FROM clean_box_scores ANTI JOIN standing USING (player_name, game_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, removed) FROM standing WHERE NOT removed
