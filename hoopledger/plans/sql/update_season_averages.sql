-- uses: averages_before_and_after_fixes
WITH
earlier AS (SELECT * EXCLUDE (corrected) FROM averages_before_and_after_fixes WHERE NOT corrected),
later AS (SELECT * EXCLUDE (corrected) FROM averages_before_and_after_fixes WHERE corrected)
SELECT
    coalesce(n.player_name, o.player_name) AS player_name,
    coalesce(n.season, o.season) AS season,
    coalesce(n.team, o.team) AS team,
    n.* EXCLUDE (player_name, season, team),
    CASE WHEN o.games_played IS NULL THEN 'added' WHEN n.games_played IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind
FROM (FROM earlier EXCEPT FROM later) AS o
FULL JOIN (FROM later EXCEPT FROM earlier) AS n
    ON o.player_name IS NOT DISTINCT FROM n.player_name
    AND o.season IS NOT DISTINCT FROM n.season
    AND o.team IS NOT DISTINCT FROM n.team
