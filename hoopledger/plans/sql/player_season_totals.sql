-- uses: clean_box_scores
SELECT
    player_name, season,
    count(*) AS games,
    count(DISTINCT team) AS teams,
    sum(minutes) AS minutes,
    sum(points)::BIGINT AS points,
    sum(fg_made) FILTER (fg_attempted NOTNULL)
        / nullif(greatest(sum(fg_attempted) FILTER (fg_made NOTNULL), 0), 0) AS fg_pct,
    sum(fg3_made) FILTER (fg3_attempted NOTNULL)
        / nullif(greatest(sum(fg3_attempted) FILTER (fg3_made NOTNULL), 0), 0) AS fg3_pct,
    sum(ft_made) FILTER (ft_attempted NOTNULL)
        / nullif(greatest(sum(ft_attempted) FILTER (ft_made NOTNULL), 0), 0) AS ft_pct,
    sum(points) FILTER (fg_attempted NOTNULL AND ft_attempted NOTNULL)
        / nullif(greatest(2 * sum(fg_attempted + 0.44 * ft_attempted) FILTER (points NOTNULL), 0), 0)::DOUBLE
        AS true_shooting_pct,
    36 * sum(points) / sum(minutes) FILTER (points NOTNULL) AS pts_per36
FROM clean_box_scores
WHERE player_name IS NOT NULL AND season IS NOT NULL
GROUP BY ALL
