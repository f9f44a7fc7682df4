-- uses: traffic_answers
SELECT request_id, status, predicted_days_missed, risk_level,
    json_object('predicted_days_missed', predicted_days_missed, 'risk_level', risk_level)::TEXT AS reply
FROM (SELECT DISTINCT request_id, status FROM json_fields)
LEFT JOIN traffic_answers ON route = 'json' AND recency = 1 AND id = request_id
