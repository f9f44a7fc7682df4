-- uses: labelled_scores
SELECT player_id, season_id, actual_days, predicted_days,
    (rank() OVER by_actual + count(*) OVER by_actual) / 2 AS actual_rank,
    (rank() OVER by_predicted + count(*) OVER by_predicted) / 2 AS predicted_rank
FROM labelled_scores WHERE recency = 1
WINDOW by_actual AS (ORDER BY actual_days), by_predicted AS (ORDER BY predicted_days)
