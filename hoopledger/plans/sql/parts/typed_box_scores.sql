-- uses: measured_lines
SELECT * EXCLUDE (fix_id, issued_at, fix_kind) FROM measured_lines WHERE row_idx IS NOT NULL
