-- uses: training_table, panel_inputs, traffic_fields
WITH train AS (SELECT * FROM training_table WHERE split = 'train'),
ranges AS (
    SELECT feature, avg(value) AS train_mean, min(value) AS low, max(value) AS high
    FROM panel_inputs JOIN train USING (player_id, season_id) GROUP BY feature
), routes AS (SELECT unnest(['json', 'form']) AS route)
SELECT route, feature, count(id) AS n, train_mean, avg(value) AS request_mean,
    count(id) FILTER (low IS NULL OR value < low OR value > high) AS outside
FROM (FROM routes, numeric_inputs) LEFT JOIN ranges USING (feature) LEFT JOIN traffic_fields USING (route, feature)
GROUP BY ALL
UNION ALL
SELECT route, 'position_group', count(DISTINCT id), NULL, NULL,
    count(DISTINCT id) FILTER ((position_group IN (SELECT position_group FROM train)) IS NOT TRUE)
FROM routes LEFT JOIN traffic_fields USING (route)
GROUP BY route
