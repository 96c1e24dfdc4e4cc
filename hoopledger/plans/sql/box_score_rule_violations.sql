-- uses: clean_box_scores
SELECT * FROM (
    SELECT player_name, game_id, season, unnest([
        if(player_name IS NULL OR game_id IS NULL OR season IS NULL OR team IS NULL, 'missing_key', NULL),
        if(game_date IS NULL, 'missing_date', NULL),
        if(win_loss IN ('W', 'L'), NULL, 'bad_result'),
        if(least(fg_made, fg_attempted, fg3_made, fg3_attempted, ft_made, ft_attempted, off_rebounds, def_rebounds,
                 rebounds, assists, steals, blocks, turnovers, personal_fouls, points) < 0, 'negative_count', NULL),
        if(fg_made > fg_attempted OR fg3_made > fg3_attempted OR ft_made > ft_attempted, 'made_over_attempted', NULL),
        if(points <> 2 * fg_made::BIGINT + coalesce(fg3_made, 0) + ft_made, 'points_mismatch', NULL),
        if(rebounds <> off_rebounds::BIGINT + def_rebounds, 'rebounds_mismatch', NULL)
    ]) AS rule_name
    FROM clean_box_scores
)
WHERE rule_name IS NOT NULL
