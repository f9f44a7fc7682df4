-- uses: labelled_scores, risk_bands
SELECT split, p.band AS predicted_band, a.band AS actual_band, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY split, p.band) AS share, avg(actual_days) AS mean_actual_days
FROM labelled_scores
ASOF JOIN risk_bands p ON predicted_days <= p.most_days
ASOF JOIN risk_bands a ON actual_days <= a.most_days
WHERE recency = 1 GROUP BY split, p.band, a.band
