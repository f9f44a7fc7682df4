-- uses: labelled_scores
WITH ranked AS (
    SELECT *,
        rank() OVER by_actual + count(*) OVER by_actual AS actual_rank,
        rank() OVER by_predicted + count(*) OVER by_predicted AS predicted_rank,
        row_number() OVER (part ORDER BY floored_days DESC, player_id, season_id) <= count(*) OVER part // 10 AS listed
    FROM labelled_scores WHERE recency = 1
    WINDOW part AS (PARTITION BY season_id, position_group),
        by_actual AS (PARTITION BY season_id, position_group ORDER BY actual_days),
        by_predicted AS (PARTITION BY season_id, position_group ORDER BY floored_days)
)
SELECT season_id, position_group, count(*) AS n, avg(abs(floored_days - actual_days)) AS mae_days,
    nullif(corr(actual_rank, predicted_rank), 'nan') AS spearman, avg(injured) FILTER (listed) AS top_decile_capture
FROM ranked GROUP BY ALL
