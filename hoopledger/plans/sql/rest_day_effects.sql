-- uses: team_game_totals
WITH rested AS (
    SELECT game.season, game.won, least(min(game.game_date - earlier.game_date) - 1, 3)::INT AS rest_days
    FROM team_game_totals AS game
    JOIN team_game_totals AS earlier
      ON game.season = earlier.season AND game.team = earlier.team AND game.game_date > earlier.game_date
    GROUP BY game.game_id, game.team, game.season, game.won
)
SELECT
    (floor(season / 10) * 10)::INT AS decade,
    rest_days,
    count(won) AS games,
    count(*) FILTER (won) AS wins,
    avg(won::INT) AS win_pct
FROM rested
GROUP BY ALL
