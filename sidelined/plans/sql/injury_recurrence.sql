-- uses: training_table, panel_inputs
SELECT replace(now.feature, 'days_missed_', '') AS injury_group, now.value > 0 AS had_injury, count(*) AS n,
    avg((next_season_days > 0)::INT) AS any_next_share, avg((later.value > 0)::INT) AS same_next_share,
    avg(next_season_days) AS mean_next_days
FROM training_table t
JOIN panel_inputs now USING (player_id, season_id)
JOIN panel_inputs later
    ON later.player_id = t.player_id AND later.season_id = t.season_id + 1 AND later.feature = now.feature
WHERE starts_with(now.feature, 'days_missed_')
GROUP BY ALL
