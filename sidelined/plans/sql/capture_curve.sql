-- uses: labelled_scores
WITH placed AS (
    SELECT split, injured,
        row_number() OVER (PARTITION BY split ORDER BY floored_days DESC, player_id, season_id) AS place
    FROM labelled_scores WHERE recency = 1
), sizes AS (
    SELECT split, unnest(range(1, 101))::INT AS top_percent, count(*) AS n FROM placed GROUP BY split
), lists AS (
    SELECT split, top_percent, n * top_percent // 100 AS listed, sum(injured) AS absences,
        count(*) FILTER (injured = 1 AND place <= n * top_percent // 100) AS hits
    FROM sizes JOIN placed USING (split) GROUP BY ALL
)
SELECT split, top_percent, listed, hits, hits / nullif(listed, 0) AS hit_rate, hits / nullif(absences, 0) AS recall
FROM lists
