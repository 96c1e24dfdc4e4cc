-- uses: player_careers, clean_salaries
SELECT
    draft_year, pos,
    count(*) AS people,
    avg(height_inches) AS mean_height,
    count(player_name) AS identifiable,
    count(career_games) AS established,
    coalesce(sum(career_games), 0)::BIGINT AS career_games,
    coalesce(sum(career_points), 0)::BIGINT AS career_points,
    coalesce(sum(earnings), 0)::BIGINT AS adjusted_earnings
FROM (SELECT *, if(count(*) OVER (PARTITION BY full_name) = 1, full_name, NULL) AS player_name FROM player_roster)
LEFT JOIN player_careers USING (player_name)
LEFT JOIN (SELECT player_name, sum(salary_inflation_adj) AS earnings FROM clean_salaries GROUP BY ALL)
    USING (player_name)
GROUP BY ALL
