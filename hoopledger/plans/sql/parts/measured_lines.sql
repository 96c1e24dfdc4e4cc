-- uses: typed_lines
-- n / d rounded half away from zero is sign(n) * ((2 * |n| + d) // (2 * d)), which needs only whole numbers.
SELECT
    * EXCLUDE (nanominutes, shot_hundredths),
    CASE WHEN nanominutes > 0
         THEN sign(points) * ((720000000000 * abs(points::HUGEINT) + nanominutes) // (2 * nanominutes)) / 10
    END AS pts_per36,
    CASE WHEN nanominutes > 0
         THEN sign(rebounds) * ((720000000000 * abs(rebounds::HUGEINT) + nanominutes) // (2 * nanominutes)) / 10
    END AS reb_per36,
    CASE WHEN nanominutes > 0
         THEN sign(assists) * ((720000000000 * abs(assists::HUGEINT) + nanominutes) // (2 * nanominutes)) / 10
    END AS ast_per36,
    CASE WHEN shot_hundredths > 0
         THEN sign(points) * ((100000 * abs(points::HUGEINT) + shot_hundredths) // (2 * shot_hundredths)) / 1000
    END AS true_shooting_pct,
    coalesce(contains(matchup, 'vs.'), false) AS is_home
FROM (
    SELECT *, round(minutes * 1e9)::HUGEINT AS nanominutes,
           100 * fg_attempted::HUGEINT + 44 * ft_attempted::HUGEINT AS shot_hundredths
    FROM typed_lines
)
