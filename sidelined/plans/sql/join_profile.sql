-- uses: clean_performances, clean_profiles
SELECT p.*, position_group, height, (season_id - year(date_of_birth))::DOUBLE AS age
FROM clean_performances p LEFT JOIN clean_profiles USING (player_id)
