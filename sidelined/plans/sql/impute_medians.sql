-- uses: season_totals
WITH heights AS (
    SELECT *, coalesce(height, median(height) OVER (PARTITION BY position_group)) AS filled_height FROM season_totals
)
SELECT * EXCLUDE (height, age, filled_height), filled_height AS height, coalesce(h.age, median(h.age) OVER ()) AS age,
    h.height IS NULL AS height_imputed, h.age IS NULL AND count(h.age) OVER () > 0 AS age_imputed
FROM heights h WHERE position_group IS NOT NULL AND filled_height IS NOT NULL
