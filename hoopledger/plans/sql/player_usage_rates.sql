-- uses: clean_box_scores
WITH
stints AS (
    SELECT player_name, season, team, count(*) AS games, sum(minutes) AS minutes, sum(points) AS points,
           sum(fg_attempted::BIGINT + 0.44 * ft_attempted::BIGINT + turnovers)::DOUBLE AS plays
    FROM clean_box_scores
    WHERE COLUMNS('^(season|team|points|fg_attempted|ft_attempted|turnovers)$') IS NOT NULL
    GROUP BY ALL
),
teams AS (SELECT season, team, sum(minutes) AS team_minutes, sum(plays) AS team_plays FROM stints GROUP BY ALL)
SELECT
    player_name, season, team, games, minutes, plays,
    CASE WHEN team_plays > 0 THEN 100 * plays * (team_minutes / 5) / (minutes * team_plays) END AS usage_pct,
    CASE WHEN plays > 0 THEN points / plays END AS points_per_play
FROM stints JOIN teams USING (season, team)
WHERE player_name IS NOT NULL
