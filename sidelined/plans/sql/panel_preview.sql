-- uses: player_season_panel
SELECT * FROM player_season_panel ORDER BY player_id, season_id LIMIT 5
