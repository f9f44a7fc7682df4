-- Every raw performance row with its season and the outcome of the two tests, the second including the first.
-- uses: normalize_seasons
SELECT p.*, s.season_id, s.season_id BETWEEN 2000 AND 2025 AS passes_season, passes_season AND nb_on_pitch > 0 AS played
FROM player_performances p
LEFT JOIN normalize_seasons s ON s.table_name = 'player_performances' AND s.season_name = p.season_name
