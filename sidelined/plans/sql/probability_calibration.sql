-- uses: labelled_scores
SELECT split, least(floor(10 * probability), 9)::INT AS bin, count(*) AS n, avg(probability) AS mean_probability,
    avg(injured) AS injured_share
FROM labelled_scores WHERE recency = 1 GROUP BY ALL
