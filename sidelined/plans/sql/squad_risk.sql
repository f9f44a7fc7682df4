-- uses: two_head_forward
SELECT team_id, season_id, count(*) AS players, sum(greatest(predicted_days, 0)) AS expected_days,
    count(*) FILTER (predicted_days > 21) AS high_risk_players,
    first(player_id ORDER BY predicted_days DESC, player_id) AS top_player_id
FROM (SELECT DISTINCT team_id, player_id, season_id FROM judged_performances WHERE played AND team_id IS NOT NULL)
JOIN two_head_forward USING (player_id, season_id)
GROUP BY ALL
