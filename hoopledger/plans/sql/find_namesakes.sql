-- uses: clean_season_stats
SELECT
    player_name,
    coalesce(roster_people, 0) AS roster_people,
    coalesce(birth_years, 0) AS birth_years,
    first_birth_year, last_birth_year,
    coalesce(stints, 0) AS stints
FROM (
    SELECT player_name, count(DISTINCT season - age) AS birth_years, min(season - age) AS first_birth_year,
           max(season - age) AS last_birth_year, count(*) AS stints
    FROM clean_season_stats
    GROUP BY ALL
)
FULL JOIN (SELECT full_name AS player_name, count(*) AS roster_people FROM player_roster GROUP BY ALL)
    USING (player_name)
WHERE player_name IS NOT NULL AND (roster_people >= 2 OR last_birth_year - first_birth_year >= 2)
