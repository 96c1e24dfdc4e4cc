-- uses: measured_lines
SELECT * EXCLUDE (row_idx, filed_at, fix_kind), (fix_kind = 'upsert' AND minutes > 0) IS NOT TRUE AS removed
FROM measured_lines
WHERE fix_kind IN ('upsert', 'delete') AND player_name IS NOT NULL AND game_id IS NOT NULL
