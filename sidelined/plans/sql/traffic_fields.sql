-- The inputs of every JSON request that can be scored, and of every form submission.
-- uses: json_fields, form_fields
SELECT 'json' AS route, request_id AS id, position_group, feature, value FROM json_fields WHERE status = 'ok'
UNION ALL
SELECT 'form', post_id, position_group, feature, value FROM form_fields
