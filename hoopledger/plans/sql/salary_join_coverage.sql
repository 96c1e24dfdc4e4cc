-- uses: clean_season_stats, clean_salaries
SELECT
    season,
    count(salary) FILTER (played) AS matched_players,
    count(*) FILTER (salary IS NULL) AS stats_only_players,
    count(*) FILTER (played IS NULL) AS salary_only_players,
    coalesce(sum(salary) FILTER (played), 0)::BIGINT AS matched_salary,
    coalesce(sum(salary) FILTER (played IS NULL), 0)::BIGINT AS unmatched_salary
FROM (SELECT DISTINCT player_name, season, true AS played FROM clean_season_stats)
FULL JOIN clean_salaries USING (player_name, season)
WHERE player_name IS NOT NULL AND season IS NOT NULL
GROUP BY ALL
