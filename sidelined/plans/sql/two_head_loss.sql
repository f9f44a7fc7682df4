-- uses: labelled_scores
WITH parts AS (
    SELECT model_id, split, count(*) AS n, sum(injured)::BIGINT AS positives,
        avg(-ln(greatest(if(injured = 1, probability, 1 - probability), exp(-100)))) AS cross_entropy,
        coalesce(avg(abs(log_days - log_next_season_days)) FILTER (injured = 1), 0) AS days_error
    FROM labelled_scores GROUP BY ALL
)
SELECT parts.*, cross_entropy + coalesce(reg_weight, 1) * days_error AS loss
FROM parts JOIN model_bundles USING (model_id)
