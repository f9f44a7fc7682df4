-- Every raw spell with its parsed fields and the outcome of the three tests, each including those before it.
-- uses: normalize_seasons, parse_dates, classify_injuries
SELECT i.player_id, s.season_id, f.parsed AS from_date, e.parsed AS end_date, i.days_missed,
    coalesce(c.injury_group, 'unknown') AS injury_group, c.reason_norm,
    (i.from_date IS NOT NULL AND f.parsed IS NULL) OR (i.end_date IS NOT NULL AND e.parsed IS NULL) AS bad_date,
    NOT isnan(i.days_missed) AND i.days_missed <= 365 AS passes_limit,
    passes_limit AND s.season_id BETWEEN 2000 AND 2025 AS passes_season,
    passes_season AND f.parsed BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2025-12-31' AS passes_date
FROM player_injuries i
LEFT JOIN normalize_seasons s ON s.table_name = 'player_injuries' AND s.season_name = i.season_name
LEFT JOIN parse_dates f ON f.column_name = 'from_date' AND f.date_text = i.from_date
LEFT JOIN parse_dates e ON e.column_name = 'end_date' AND e.date_text = i.end_date
LEFT JOIN classify_injuries c ON c.injury_reason = i.injury_reason
