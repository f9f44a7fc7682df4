-- Each form submission's position group and numeric inputs, one row per input.
-- uses: numeric_inputs
WITH posts AS (
    -- Escaping every percent sign and then restoring the well-formed escapes keeps the broken ones literal.
    SELECT DISTINCT post_id,
        body.replace('+', ' ').replace('%', '%25').regexp_replace('%25([0-9A-Fa-f]{2})', '%\1', 'g').split('&') AS pairs
    FROM form_posts
), members AS (
    SELECT post_id, url_decode(split_part(pair, '=', 1)) AS feature,
        url_decode(arg_min(regexp_extract(pair, '(?s)=(.*)', 1), place)) AS text
    FROM (SELECT post_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM posts) GROUP BY ALL
)
SELECT post_id, chosen.text AS position_group, wanted.feature,
    if(regexp_full_match(members.text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), members.text::DOUBLE, 0) AS value
FROM (FROM posts, numeric_inputs) wanted
LEFT JOIN members USING (post_id, feature)
LEFT JOIN (FROM members WHERE feature = 'position_group') chosen USING (post_id)
