-- uses: game_results
WITH RECURSIVE
links AS (
    SELECT season, home_team AS team, away_team AS other FROM game_results WHERE season IS NOT NULL
    UNION ALL SELECT season, away_team, home_team FROM game_results WHERE season IS NOT NULL
),
reach AS (
    SELECT DISTINCT season, team, team AS reached FROM links
    UNION
    SELECT r.season, r.team, l.other
    FROM reach AS r JOIN (SELECT DISTINCT * FROM links) AS l ON l.season = r.season AND l.team = r.reached
)
SELECT
    season, team, group_team,
    count(*) OVER whole_group AS group_teams,
    (sum(games) OVER whole_group // 2)::BIGINT AS group_games
FROM (SELECT season, team, min(reached) AS group_team FROM reach GROUP BY ALL)
JOIN (SELECT season, team, count(*) AS games FROM links GROUP BY ALL) USING (season, team)
WINDOW whole_group AS (PARTITION BY season, group_team)
