-- The explored columns and the log target of each labelled row, in long form.
-- uses: training_table
WITH numbers AS (
    SELECT player_id, season_id, position_group,
        COLUMNS(* EXCLUDE (player_id, season_id, position_group, split))::DOUBLE
    FROM training_table
)
UNPIVOT numbers ON COLUMNS(* EXCLUDE (player_id, season_id, position_group, next_season_days))
INTO NAME column_name VALUE x
