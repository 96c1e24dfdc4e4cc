-- uses: clean_box_scores, merge_box_score_fixes
-- Means pass through a 12-place decimal, which clears their binary noise, and are then rounded as decimals.
SELECT
    corrected, player_name, season, team,
    count(*) AS games_played,
    round(avg(minutes)::DECIMAL(30, 12), 1)::DOUBLE AS mpg,
    round(avg(points)::DECIMAL(30, 12), 1)::DOUBLE AS ppg,
    round(avg(rebounds)::DECIMAL(30, 12), 1)::DOUBLE AS rpg,
    round(avg(assists)::DECIMAL(30, 12), 1)::DOUBLE AS apg,
    round(avg(steals)::DECIMAL(30, 12), 1)::DOUBLE AS spg,
    round(avg(blocks)::DECIMAL(30, 12), 1)::DOUBLE AS bpg,
    round(avg(turnovers)::DECIMAL(30, 12), 1)::DOUBLE AS tpg,
    round(avg(fg_pct)::DECIMAL(30, 12), 3)::DOUBLE AS fg_pct,
    round(avg(fg3_pct)::DECIMAL(30, 12), 3)::DOUBLE AS fg3_pct,
    round(avg(ft_pct)::DECIMAL(30, 12), 3)::DOUBLE AS ft_pct,
    round(avg(true_shooting_pct)::DECIMAL(30, 12), 3)::DOUBLE AS ts_pct,
    round(avg(pts_per36)::DECIMAL(30, 12), 1)::DOUBLE AS pts_per36,
    round(avg(plus_minus)::DECIMAL(30, 12), 1)::DOUBLE AS avg_plus_minus,
    sum(points)::BIGINT AS total_points,
    sum(rebounds)::BIGINT AS total_rebounds,
    sum(assists)::BIGINT AS total_assists
FROM (
    SELECT *, false AS corrected FROM clean_box_scores
    UNION ALL BY NAME
    SELECT *, true AS corrected FROM merge_box_score_fixes
)
GROUP BY ALL
