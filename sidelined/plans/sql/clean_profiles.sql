-- uses: parse_dates, group_positions
WITH versions AS (
    SELECT DISTINCT player_id, d.parsed AS date_of_birth, g.position_group,
        if(height = 0 OR isnan(height), NULL, height) AS height
    FROM player_profiles p
    LEFT JOIN parse_dates d ON d.column_name = 'date_of_birth' AND d.date_text = p.date_of_birth
    LEFT JOIN group_positions g USING (position)
    WHERE player_id IS NOT NULL
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY player_id) = 1
