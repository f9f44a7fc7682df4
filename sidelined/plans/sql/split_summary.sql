-- uses: training_table
SELECT split, min(season_id) AS first_season, max(season_id) AS last_season, count(*) AS n,
    avg((next_season_days > 0)::INT) AS injured_share, avg(next_season_days) AS mean_next_days
FROM training_table GROUP BY split
