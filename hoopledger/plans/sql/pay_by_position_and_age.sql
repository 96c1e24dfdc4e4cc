-- uses: salary_training_set
SELECT
    grouping(decade, position, age)::INT AS rolled_up,
    decade, position, age,
    count(*) AS stints,
    count(DISTINCT player_name) AS players,
    avg(salary) AS mean_salary,
    median(salary::DOUBLE) AS median_salary,
    avg(ppg) AS mean_ppg
FROM (SELECT *, (floor(season / 10) * 10)::INT AS decade FROM salary_training_set)
GROUP BY CUBE (decade, position, age)
HAVING stints > 0
