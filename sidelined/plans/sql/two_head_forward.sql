-- uses: panel_scores
SELECT * EXCLUDE (model_id, recency) FROM panel_scores WHERE recency = 1
