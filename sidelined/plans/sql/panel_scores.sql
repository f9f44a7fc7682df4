-- Every release's outputs for every panel row; the newest release has recency 1.
-- uses: panel_inputs, network_units
WITH records AS (SELECT player_id, season_id, map(list(feature), list(value)) AS inputs FROM panel_inputs GROUP BY ALL),
encoded AS (
    SELECT model_id, player_id, season_id, [coalesce(inputs[name], 0) FOR name IN encoded_names] AS x
    FROM records, model_bundles
), first_layer AS (
    SELECT model_id, player_id, season_id, list(greatest(0, list_dot_product(weights, x) + bias) ORDER BY unit) AS x
    FROM encoded JOIN network_units USING (model_id) WHERE layer = 1 GROUP BY ALL
), second_layer AS (
    SELECT model_id, player_id, season_id, list(greatest(0, list_dot_product(weights, x) + bias) ORDER BY unit) AS x
    FROM first_layer JOIN network_units USING (model_id) WHERE layer = 2 GROUP BY ALL
)
SELECT model_id, dense_rank() OVER (ORDER BY released_at DESC, model_id DESC) AS recency, player_id, season_id,
    1 / (1 + exp(-(list_dot_product(w_prob::DOUBLE[], x) + b_prob))) AS probability,
    list_dot_product(w_days::DOUBLE[], x) + b_days AS log_days,
    exp(probability * log_days) - 1 AS predicted_days
FROM second_layer JOIN model_bundles USING (model_id)
