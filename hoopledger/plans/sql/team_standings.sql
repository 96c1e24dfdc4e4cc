-- uses: team_game_totals
SELECT *, if(win_pct IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY win_pct DESC))::INT AS season_rank
FROM (
    SELECT
        season, team,
        count(*) AS games,
        count(*) FILTER (won) AS wins,
        count(*) FILTER (NOT won) AS losses,
        count(*) FILTER (won AND is_home) AS home_wins,
        wins / nullif(wins + losses, 0) AS win_pct,
        avg(points) AS points_per_game
    FROM team_game_totals
    WHERE season IS NOT NULL
    GROUP BY season, team
)
