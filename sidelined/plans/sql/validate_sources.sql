-- uses: judged_spells, judged_performances, group_positions
WITH known AS (SELECT player_id, count(*) AS copies FROM player_profiles WHERE player_id IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT 'player_injuries' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (player_id IS NULL) AS null_player,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_injuries)) AS repeated_row,
        count(*) FILTER (season_id IS NULL) AS bad_season,
        count(player_id) FILTER (copies IS NULL) AS no_profile,
        count(*) FILTER (bad_date) AS bad_date,
        count(*) FILTER (days_missed < 0) AS negative_days
    FROM judged_spells LEFT JOIN known USING (player_id)
    UNION ALL BY NAME
    SELECT 'player_performances' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (player_id IS NULL) AS null_player,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_performances)) AS repeated_row,
        count(*) FILTER (season_id IS NULL) AS bad_season,
        count(player_id) FILTER (copies IS NULL) AS no_profile
    FROM judged_performances LEFT JOIN known USING (player_id)
    UNION ALL BY NAME
    SELECT 'player_profiles' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (player_id IS NULL) AS null_player,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_profiles)) AS repeated_row,
        count(date_of_birth) FILTER (parsed IS NULL) AS bad_date,
        count(*) FILTER (copies > 1) AS repeated_key,
        count(*) FILTER (position_group IS NULL) AS unknown_position
    FROM player_profiles
    LEFT JOIN known USING (player_id)
    LEFT JOIN group_positions USING (position)
    LEFT JOIN parse_dates ON column_name = 'date_of_birth' AND date_text = date_of_birth
)
SELECT table_name, check_name, rows_checked, rows_failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME check_name VALUE rows_failed)
