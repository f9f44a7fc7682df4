-- Every release's outputs beside what really happened.
-- uses: training_table, panel_scores
SELECT s.*, greatest(predicted_days, 0) AS floored_days, split, position_group, next_season_days AS actual_days,
    log_next_season_days, (next_season_days > 0)::INT AS injured
FROM panel_scores s JOIN training_table USING (player_id, season_id)
