-- uses: training_table
SELECT player_id, season_id, split, log_next_season_days, (next_season_days > 0)::INT AS any_injury,
    if(next_season_days > 0, 5, 1)::DOUBLE AS sample_weight
FROM training_table WHERE split <> 'test'
