-- uses: typed_box_scores
WITH
played AS (
    SELECT player_name, game_id, row_idx, to_json(struct_pack(*COLUMNS(* EXCLUDE (
        player_name, game_id, row_idx, filed_at, pts_per36, reb_per36, ast_per36, true_shooting_pct, is_home
    )))) AS line
    FROM typed_box_scores
    WHERE minutes > 0
    QUALIFY count(*) OVER (PARTITION BY player_name, game_id) > 1
),
grouped AS (
    SELECT player_name, game_id, count(*) AS copies, min(row_idx) AS kept_row_idx, list(DISTINCT line) AS lines
    FROM played
    GROUP BY ALL
)
SELECT
    player_name, game_id, copies, len(lines) AS versions, kept_row_idx,
    array_to_string(list_filter(
        json_keys(lines[1]), lambda name: list_unique([json_extract(line, name)::VARCHAR FOR line IN lines]) > 1
    ), ',') AS differing_columns
FROM grouped
WHERE len(lines) > 1
