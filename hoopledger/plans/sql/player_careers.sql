-- uses: clean_box_scores
SELECT * FROM (
    SELECT
        player_name,
        min(season) AS first_season,
        max(season) AS last_season,
        count(DISTINCT season) AS seasons_played,
        count(*) AS career_games,
        sum(points)::BIGINT AS career_points,
        sum(rebounds)::BIGINT AS career_rebounds,
        sum(assists)::BIGINT AS career_assists,
        round(avg(points)::DECIMAL(30, 12), 1)::DOUBLE AS career_ppg,
        round(avg(rebounds)::DECIMAL(30, 12), 1)::DOUBLE AS career_rpg,
        round(avg(assists)::DECIMAL(30, 12), 1)::DOUBLE AS career_apg,
        round(avg(true_shooting_pct)::DECIMAL(30, 12), 3)::DOUBLE AS career_ts_pct
    FROM clean_box_scores
    GROUP BY ALL
)
WHERE career_games >= 50
