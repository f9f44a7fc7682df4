-- Lists every covered day. Within an unbroken run, a day and its place among the player's days rise in step.
-- uses: clean_injuries
WITH spells AS (
    SELECT player_id, from_date::DATE AS day, days_missed, ceil(days_missed)::INT AS length
    FROM clean_injuries WHERE player_id IS NOT NULL AND days_missed > 0
),
covered AS (SELECT DISTINCT player_id, day + unnest(range(length))::INT AS day FROM spells),
runs AS (SELECT *, day - (row_number() OVER (PARTITION BY player_id ORDER BY day))::INT AS run FROM covered)
SELECT player_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS calendar_days,
    count(length) AS spells, sum(days_missed) AS reported_days,
    (sum(length) - count(DISTINCT day))::BIGINT AS double_counted_days
FROM runs LEFT JOIN spells USING (player_id, day)
GROUP BY player_id, run
