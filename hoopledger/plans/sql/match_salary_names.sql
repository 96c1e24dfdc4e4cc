-- uses: clean_season_stats, clean_salaries
WITH
paid AS (SELECT player_name, season FROM clean_salaries),
played AS (SELECT player_name, season FROM clean_season_stats),
unmatched AS (
    SELECT *, regexp_replace(lower(strip_accents(player_name)), '\PL', '', 'g') AS folded
    FROM (
        SELECT *, true AS has_salary FROM (FROM paid EXCEPT FROM played)
        UNION ALL SELECT *, false FROM (FROM played EXCEPT FROM paid)
    )
    WHERE player_name IS NOT NULL AND season IS NOT NULL
),
-- Counted in characters: at most one edit is left if a common head and a common tail cover all but one.
qualifying AS (
    SELECT a.player_name, season, b.player_name AS stats_name, (a.folded <> b.folded)::INT AS distance
    FROM unmatched AS a JOIN unmatched AS b USING (season)
    WHERE a.has_salary AND NOT b.has_salary AND a.folded <> '' AND b.folded <> ''
      AND abs(len(a.folded) - len(b.folded)) <= 1
      AND list_bool_or([
          left(a.folded, head) = left(b.folded, head)
          AND right(a.folded, greatest(len(a.folded), len(b.folded)) - head - 1)
              = right(b.folded, greatest(len(a.folded), len(b.folded)) - head - 1)
          FOR head IN range(greatest(len(a.folded), len(b.folded)))
      ])
)
SELECT
    player_name AS salary_name, season,
    first(stats_name ORDER BY distance, stats_name) AS stats_name,
    min(distance) AS distance,
    count(stats_name) AS candidates
FROM unmatched LEFT JOIN qualifying USING (player_name, season)
WHERE has_salary
GROUP BY ALL
