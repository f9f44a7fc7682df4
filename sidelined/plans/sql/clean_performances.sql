-- uses: judged_performances
SELECT player_id, season_id, nb_in_group, nb_on_pitch, if(NOT isnan(goals), goals, 0) AS goals,
    assists, subed_in, subed_out, yellow_cards, goals_conceded
FROM judged_performances WHERE played
