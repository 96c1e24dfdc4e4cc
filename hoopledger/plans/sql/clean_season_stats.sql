-- uses: typed_season_stats
SELECT DISTINCT ON (player_name, season, team) * EXCLUDE (row_idx)
FROM typed_season_stats
WHERE team <> 'TOT'
ORDER BY row_idx
