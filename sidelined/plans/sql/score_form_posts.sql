-- uses: traffic_answers
SELECT post_id, position_group, predicted_days_missed, risk_level,
    printf('Predicted days missed: %.1f, Risk level: %s', predicted_days_missed, risk_level) AS message
FROM (SELECT DISTINCT post_id, position_group FROM form_fields)
LEFT JOIN traffic_answers ON route = 'form' AND recency = 1 AND id = post_id
