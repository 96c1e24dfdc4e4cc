-- uses: clean_box_scores
WITH
sheets AS (
    SELECT
        game_id, team, min(season) AS season, sum(points) AS pts, sum(fg_made) AS fgm, sum(fg_attempted) AS fga,
        coalesce(sum(fg3_made), 0) AS fg3m, sum(ft_made) AS ftm, sum(ft_attempted) AS fta,
        sum(off_rebounds) AS oreb, sum(def_rebounds) AS dreb, sum(turnovers) AS tov
    FROM clean_box_scores
    WHERE game_id IS NOT NULL AND team IS NOT NULL
    GROUP BY game_id, team
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
),
complete AS (SELECT *, (fga + 0.44 * fta + tov)::DOUBLE AS plays FROM sheets WHERE COLUMNS(*) IS NOT NULL)
SELECT
    a.season, a.team,
    count(*) AS games,
    avg(a.plays - a.oreb + b.plays - b.oreb) / 2 AS pace,
    CASE WHEN pace > 0 THEN 100 * avg(a.pts) / pace END AS offensive_rating,
    CASE WHEN pace > 0 THEN 100 * avg(b.pts) / pace END AS defensive_rating,
    CASE WHEN sum(a.fga) > 0 THEN sum(a.fgm + a.fg3m / 2) / sum(a.fga) END AS efg_pct,
    CASE WHEN sum(a.plays) > 0 THEN sum(a.tov) / sum(a.plays) END AS turnover_pct,
    CASE WHEN sum(a.oreb + b.dreb) > 0 THEN sum(a.oreb) / sum(a.oreb + b.dreb) END AS off_rebound_pct,
    CASE WHEN sum(a.fga) > 0 THEN sum(a.ftm) / sum(a.fga) END AS free_throw_rate
FROM complete AS a JOIN complete AS b ON a.game_id = b.game_id AND a.team <> b.team
GROUP BY a.season, a.team
