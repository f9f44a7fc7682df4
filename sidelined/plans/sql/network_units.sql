-- One row per hidden unit of each released network.
SELECT model_id, 1 AS layer, generate_subscripts(b1, 1) AS unit, unnest(w1)::DOUBLE[] AS weights, unnest(b1) AS bias
FROM model_bundles
UNION ALL
SELECT model_id, 2, generate_subscripts(b2, 1), unnest(w2)::DOUBLE[], unnest(b2) FROM model_bundles
