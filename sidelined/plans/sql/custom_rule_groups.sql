-- uses: judged_spells
WITH ruled AS (
    SELECT injury_group, days_missed,
        (
            SELECT first(rule_group ORDER BY priority, rule_id)
            FROM injury_rules WHERE keyword <> '' AND contains(reason_norm, lower(keyword))
        ) AS matched
    FROM judged_spells WHERE passes_date
)
SELECT injury_group, coalesce(matched, 'unknown') AS rule_group, count(*) AS spells, sum(days_missed) AS days_missed
FROM ruled GROUP BY ALL
