-- uses: training_table, panel_inputs
WITH inputs AS (SELECT i.*, split FROM panel_inputs i JOIN training_table USING (player_id, season_id)),
layout AS (SELECT DISTINCT feature FROM inputs WHERE split = 'train' OR feature NOT LIKE '%=%')
SELECT player_id, season_id, t.split, list(coalesce(value, 0) ORDER BY feature) AS features
FROM (SELECT *, unnest((SELECT list(feature) FROM layout)) AS feature FROM training_table) t
LEFT JOIN inputs USING (player_id, season_id, feature)
GROUP BY ALL
