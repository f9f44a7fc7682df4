-- The service's traffic in long form; the position group is an indicator named after its level.
-- uses: traffic_fields
SELECT route, id, feature, value FROM traffic_fields
UNION
SELECT route, id, 'position_group=' || position_group, 1 FROM traffic_fields WHERE position_group IS NOT NULL
