WITH names AS (
    SELECT 'player_injuries' AS table_name, season_name FROM player_injuries
    UNION ALL
    SELECT 'player_performances', season_name FROM player_performances
), spellings AS (
    SELECT table_name, season_name, count(*) AS row_count,
        regexp_extract(
            regexp_replace(season_name, '[\s\v\x85\pZ]', ' ', 'g'),
            '^ *(\d{4}|\d{2}) *(?:/ *(\d{4}|\d{2}) *)?$',
            ['opens', 'closes']
        ) AS years
    FROM names WHERE season_name IS NOT NULL GROUP BY table_name, season_name
), numbers AS (
    SELECT *, try_cast(years.opens AS INT) AS opens, try_cast(years.closes AS INT) AS closes FROM spellings
)
SELECT table_name, season_name,
    CASE
        WHEN length(years.opens) = 4 THEN opens
        WHEN length(years.closes) = 4 THEN opens + 100 * floor((closes - opens) / 100)::INT
        ELSE 1950 + (opens + 50) % 100
    END AS season_id,
    row_count
FROM numbers
