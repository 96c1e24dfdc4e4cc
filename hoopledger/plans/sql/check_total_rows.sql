-- uses: typed_season_stats, clean_season_stats
WITH
totals AS (
    SELECT DISTINCT ON (player_name, season)
        player_name, season, games_played AS total_games, points AS total_ppg, true AS has_total
    FROM typed_season_stats
    WHERE team = 'TOT'
    ORDER BY row_idx
),
parts AS (
    SELECT
        player_name, season,
        count(*) AS teams,
        sum(games_played)::BIGINT AS stint_games,
        sum(games_played) FILTER (points IS NOT NULL) AS scored_games,
        CASE WHEN scored_games > 0 THEN sum(games_played * points) / scored_games END AS stint_ppg
    FROM clean_season_stats
    GROUP BY player_name, season
)
SELECT
    player_name, season, coalesce(teams, 0) AS stints, stint_games, total_games, stint_ppg, total_ppg,
    CASE WHEN has_total IS NULL THEN 'total_missing'
         WHEN stints < 2 THEN 'stints_missing'
         WHEN stint_games IS DISTINCT FROM total_games THEN 'games_differ'
         WHEN (stint_ppg IS NULL) <> (total_ppg IS NULL) THEN 'points_differ'
         WHEN round(abs(stint_ppg - total_ppg), 9) > 0.15 THEN 'points_differ'
         ELSE 'agree' END AS status
FROM totals FULL JOIN parts USING (player_name, season)
WHERE player_name IS NOT NULL AND season IS NOT NULL AND (has_total OR teams > 1)
