-- uses: clean_box_scores
SELECT
    game_id, team,
    min(season) AS season,
    min(game_date) AS game_date,
    bool_or(is_home) AS is_home,
    nullif(count(*) FILTER (win_loss = 'W') - count(*) FILTER (win_loss = 'L'), 0) > 0 AS won,
    count(*) AS players,
    sum(minutes) AS minutes,
    sum(points)::BIGINT AS points,
    sum(rebounds)::BIGINT AS rebounds,
    sum(assists)::BIGINT AS assists,
    sum(turnovers)::BIGINT AS turnovers
FROM clean_box_scores
WHERE game_id IS NOT NULL AND team IS NOT NULL
GROUP BY ALL
