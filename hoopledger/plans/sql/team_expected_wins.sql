-- uses: game_results
WITH
sides AS (
    SELECT season, home_team AS team, home_won AS won, home_points AS scored, away_points AS allowed FROM game_results
    UNION ALL SELECT season, away_team, NOT home_won, away_points, home_points FROM game_results
),
records AS (
    SELECT season, team, count(*) AS games, count(*) FILTER (won) AS wins,
           sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against
    FROM sides
    WHERE season IS NOT NULL AND won IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN points_for > 0 AND points_against >= 0
         THEN games * pow(points_for, 13.91) / (pow(points_for, 13.91) + pow(points_against, 13.91))
    END AS expected_wins,
    wins - expected_wins AS luck
FROM records
