-- uses: join_profile
SELECT player_id, season_id,
    sum(coalesce(nb_in_group, 0))::BIGINT AS nb_in_group,
    sum(coalesce(nb_on_pitch, 0))::BIGINT AS nb_on_pitch,
    sum(coalesce(goals, 0)) AS goals,
    sum(coalesce(assists, 0))::BIGINT AS assists,
    sum(coalesce(subed_in, 0))::BIGINT AS subed_in,
    sum(coalesce(subed_out, 0))::BIGINT AS subed_out,
    sum(coalesce(yellow_cards, 0))::BIGINT AS yellow_cards,
    sum(coalesce(goals_conceded, 0))::BIGINT AS goals_conceded,
    position_group, height, age
FROM join_profile WHERE player_id IS NOT NULL GROUP BY ALL
