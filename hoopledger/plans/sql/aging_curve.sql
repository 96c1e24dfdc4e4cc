-- uses: clean_season_stats
WITH seasons AS (
    SELECT
        player_name, season, min(age) AS age,
        sum(points * games_played) / sum(games_played) AS ppg,
        sum(minutes_played * games_played) / sum(games_played) AS mpg
    FROM clean_season_stats
    WHERE games_played > 0 AND COLUMNS('^(player_name|season|age|points|minutes_played)$') IS NOT NULL
    GROUP BY player_name, season
    HAVING sum(games_played) >= 20
)
SELECT
    a.age, count(*) AS pairs,
    avg(a.ppg) AS ppg_before, avg(b.ppg) AS ppg_after, avg(a.mpg) AS mpg_before, avg(b.mpg) AS mpg_after
FROM seasons AS a
JOIN seasons AS b ON b.player_name = a.player_name AND b.season = a.season + 1 AND b.age = a.age + 1
GROUP BY a.age
