-- uses: unlimited_seasons
WITH kept AS (SELECT * FROM unlimited_seasons WHERE total_days_missed <= 365)
SELECT *,
    EXISTS (FROM kept n WHERE n.player_id = k.player_id AND n.season_id = k.season_id + 1) AS has_next_season,
    (
        SELECT arg_min(n.total_days_missed, n.season_id)
        FROM kept n WHERE n.player_id = k.player_id AND n.season_id > k.season_id
    ) AS next_season_days
FROM kept k
