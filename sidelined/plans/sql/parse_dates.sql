WITH texts AS (
    SELECT 'from_date' AS column_name, from_date AS date_text FROM player_injuries
    UNION ALL SELECT 'end_date', end_date FROM player_injuries
    UNION ALL SELECT 'date_of_birth', date_of_birth FROM player_profiles
)
SELECT column_name, date_text,
    CASE
        WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            AND trim(date_text) NOT LIKE '0000%'
        THEN try_cast(trim(date_text) AS TIMESTAMP)
    END AS parsed,
    count(*) AS row_count
FROM texts WHERE date_text IS NOT NULL GROUP BY column_name, date_text
