-- Box scores and corrections, with every number cell as an exact decimal.
SELECT
    row_idx, filed_at, fix_id, issued_at, fix_kind, game_id, player_name, team, matchup, wl,
    CASE WHEN regexp_full_match(game_date, '[A-Za-z]+ \d{1,2}, \d{4}|\d{4}-\d{2}-\d{2}')
         THEN try_strptime(game_date, ['%b %d, %Y', '%B %d, %Y', '%Y-%m-%d'])::DATE END AS game_date,
    TRY_CAST(regexp_extract(
        COLUMNS('^(season|mins|fg.*|ft.*|.?reb|ast|stl|blk|tov|pf|pts|plus_minus)$'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DECIMAL(28, 12))
FROM (FROM raw_box_scores UNION ALL BY NAME FROM box_score_fixes)
