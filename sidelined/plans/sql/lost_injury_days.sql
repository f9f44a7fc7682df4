-- uses: player_season_panel
SELECT season_id,
    CASE
        WHEN player_id IS NULL THEN 'no_player'
        WHEN over_limit THEN 'group_limit'
        WHEN played.nb_on_pitch IS NULL THEN 'no_appearance'
        WHEN filled.nb_on_pitch IS NULL THEN 'no_profile'
        WHEN panel.nb_on_pitch IS NULL THEN 'season_limit'
        ELSE 'kept'
    END AS fate,
    count(*) AS spells, sum(days_missed) AS days_missed
FROM clean_injuries
LEFT JOIN injury_totals USING (player_id, season_id, injury_group)
LEFT JOIN season_totals played USING (player_id, season_id)
LEFT JOIN impute_medians filled USING (player_id, season_id)
LEFT JOIN player_season_panel panel USING (player_id, season_id)
GROUP BY ALL
