-- uses: typed_fixes
SELECT DISTINCT ON (player_name, game_id)
    player_name, game_id, fix_id, issued_at, removed,
    if(removed, NULL, minutes) AS minutes,
    if(removed, NULL, points) AS points,
    if(removed, NULL, rebounds) AS rebounds,
    if(removed, NULL, assists) AS assists,
    count(DISTINCT fix_id) OVER (PARTITION BY player_name, game_id) AS fixes_seen
FROM typed_fixes
ORDER BY issued_at DESC, fix_id DESC
