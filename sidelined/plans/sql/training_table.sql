-- uses: player_season_panel
SELECT * EXCLUDE (has_next_season), ln(1 + next_season_days) AS log_next_season_days,
    CASE WHEN season_id <= 2018 THEN 'train' WHEN season_id <= 2021 THEN 'val' ELSE 'test' END AS split
FROM player_season_panel WHERE has_next_season AND next_season_days > -1
