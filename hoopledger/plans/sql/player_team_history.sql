-- uses: numbered_games
WITH spells AS (
    SELECT player_name, team, min(game_no) AS first_no, min(game_date) AS first_date, max(game_date) AS last_date,
           count(*) AS games
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY game_no)
                  - row_number() OVER (PARTITION BY player_name, team ORDER BY game_no) AS run
        FROM numbered_games
        WHERE team IS NOT NULL
    )
    GROUP BY player_name, team, run
)
SELECT
    player_name, row_number() OVER career AS spell_no, team, first_date, last_date, games,
    lead(team) OVER career AS next_team, lead(first_date) OVER career AS next_date
FROM spells
WINDOW career AS (PARTITION BY player_name ORDER BY first_no)
