-- Each JSON request's status, position group and numeric inputs, one row per input.
-- uses: numeric_inputs
WITH bodies AS (
    -- DuckDB tolerates trailing commas, NaN and Infinity, so those are looked for outside the strings.
    SELECT DISTINCT request_id, body,
        json_valid(body) AND regexp_matches(body, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf') AS is_object
    FROM predict_requests
), members AS (
    SELECT request_id, j.key AS feature, arg_max(j.type, j.id) AS kind, arg_max_null(j.value ->> '$', j.id) AS text
    FROM bodies, json_each(if(is_object, body, '{}')) j GROUP BY ALL
), inputs AS (
    SELECT request_id, is_object, feature,
        CASE
            WHEN kind IS NULL THEN 0
            WHEN kind = 'BOOLEAN' THEN (text = 'true')::INT
            WHEN kind = 'VARCHAR' AND NOT regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 0
            WHEN kind NOT IN ('NULL', 'ARRAY', 'OBJECT') THEN text::DOUBLE
        END AS value
    FROM (FROM bodies, numeric_inputs) LEFT JOIN members USING (request_id, feature)
)
SELECT request_id,
    CASE
        WHEN is_object IS NOT TRUE THEN 'malformed'
        WHEN bool_or(value IS NULL) OVER (PARTITION BY request_id) THEN 'invalid'
        ELSE 'ok'
    END AS status,
    text AS position_group, inputs.feature, value
FROM inputs
LEFT JOIN (FROM members WHERE feature = 'position_group' AND kind = 'VARCHAR') USING (request_id)
