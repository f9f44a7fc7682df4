-- The finite predictions among the traffic scores, as they are shown.
-- uses: traffic_scores, risk_bands
SELECT s.*, round(predicted_days, 1) + 0 AS predicted_days_missed, band AS risk_level
FROM traffic_scores s ASOF JOIN risk_bands ON predicted_days <= most_days
WHERE isfinite(predicted_days)
