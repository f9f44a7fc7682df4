-- The model inputs of each panel row in long form; the position group is an indicator named after its level.
-- uses: player_season_panel
WITH numbers AS (
    SELECT player_id, season_id,
        COLUMNS(
            * EXCLUDE (player_id, season_id, nb_in_group, position_group, has_next_season, next_season_days)
        )::DOUBLE
    FROM player_season_panel
)
SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (player_id, season_id)) INTO NAME feature VALUE value)
UNION ALL
SELECT player_id, season_id, 'position_group=' || position_group, 1 FROM player_season_panel
