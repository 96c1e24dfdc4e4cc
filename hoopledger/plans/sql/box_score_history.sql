-- uses: typed_lines
WITH
events AS (
    SELECT
        *,
        coalesce(issued_at, filed_at) AS known_at,
        (fix_kind = 'delete' OR (minutes > 0) IS NOT TRUE) IS TRUE AS removed
    FROM typed_lines
    WHERE (row_idx IS NOT NULL AND minutes > 0)
        OR (fix_kind IN ('upsert', 'delete') AND player_name IS NOT NULL AND game_id IS NOT NULL)
),
moments AS (SELECT DISTINCT player_name AS who, game_id AS game, known_at AS valid_from FROM events),
standing AS (
    SELECT
        who, game, valid_from, fix_id, removed,
        struct_pack(*COLUMNS(events.* EXCLUDE (row_idx, filed_at, fix_id, issued_at, fix_kind, known_at, removed)))
            AS line
    FROM moments
    JOIN events ON who IS NOT DISTINCT FROM player_name AND game IS NOT DISTINCT FROM game_id AND known_at <= valid_from
    QUALIFY row_number() OVER (PARTITION BY who, game, valid_from ORDER BY issued_at DESC, fix_id DESC, row_idx) = 1
),
turns AS (
    FROM standing
    QUALIFY if(removed, NULL, line)
        IS DISTINCT FROM lag(if(removed, NULL, line)) OVER (PARTITION BY who, game ORDER BY valid_from)
)
SELECT
    line.*,
    (count_if(NOT removed) OVER of_line)::INT AS version_no,
    valid_from,
    lead(valid_from) OVER of_line AS valid_to,
    fix_id
FROM turns
WINDOW of_line AS (PARTITION BY who, game ORDER BY valid_from)
QUALIFY NOT removed
