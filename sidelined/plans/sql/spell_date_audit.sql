-- uses: judged_spells
WITH dates AS (
    SELECT season_id, unnest(['from_date', 'end_date']) AS column_name, unnest([from_date, end_date]) AS moment
    FROM judged_spells WHERE passes_season
),
moments AS (
    SELECT *, epoch(moment)::BIGINT AS x, unnest([season_id::VARCHAR, 'all']) AS season FROM dates
    UNION ALL BY NAME SELECT unnest(['from_date', 'end_date']) AS column_name, 'all' AS season
),
figures AS (
    SELECT column_name, season, count(season_id) AS spells, count(x) AS n, avg(x) AS mean, min(x) AS earliest,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS latest,
        count(*) FILTER (moment < TIMESTAMP '2000-01-01') AS before_range,
        count(*) FILTER (moment > TIMESTAMP '2025-12-31') AS after_range,
        count(*) FILTER (year(moment) NOT IN (season_id, season_id + 1)) AS off_season
    FROM moments GROUP BY ALL
)
SELECT column_name, season, spells, n,
    make_timestamp(floor(COLUMNS('^(mean|earliest|q1|median|q3|latest)$'))::BIGINT * 1000000),
    before_range, after_range, off_season
FROM figures
