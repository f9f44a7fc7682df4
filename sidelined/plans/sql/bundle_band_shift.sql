-- uses: traffic_answers
SELECT o.risk_level AS old_band, n.risk_level AS new_band, count(*) AS requests,
    avg(abs(n.predicted_days - o.predicted_days)) AS mean_abs_change
FROM traffic_answers o JOIN traffic_answers n USING (route, id)
WHERE route = 'json' AND o.recency = 2 AND n.recency = 1
GROUP BY ALL
