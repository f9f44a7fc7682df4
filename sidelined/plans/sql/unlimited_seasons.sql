-- The panel's rows before the limit on the season total.
-- uses: impute_medians, injury_pivot
WITH joined AS (
    SELECT s.* EXCLUDE (height_imputed, age_imputed), coalesce(COLUMNS('^days_missed_.*'), 0) AS '\0'
    FROM impute_medians s LEFT JOIN injury_pivot USING (player_id, season_id)
)
SELECT *, list_sum([*COLUMNS('^days_missed_')]) AS total_days_missed FROM joined
