-- uses: clean_injuries
SELECT player_id, season_id, injury_group, count(*) AS injuries_count, sum(days_missed) AS total_days_missed,
    sum(days_missed) > 365 AS over_limit
FROM clean_injuries WHERE player_id IS NOT NULL GROUP BY ALL
