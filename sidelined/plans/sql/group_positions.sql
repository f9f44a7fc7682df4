SELECT position,
    -- The listed roles of each position group.
    CASE
        WHEN regexp_full_match(position, 'Attack( - (Centre-Forward|Left Winger|Right Winger|Second Striker))?')
            THEN 'Attack'
        WHEN regexp_full_match(position, 'Midfield( - (Attacking|Central|Defensive|Left|Right) Midfield)?')
            THEN 'Midfield'
        WHEN regexp_full_match(position, 'Defender( - (Centre-Back|Left-Back|Right-Back|Sweeper))?')
            THEN 'Defense'
        WHEN position = 'Goalkeeper' THEN 'Goalkeeper'
    END AS position_group,
    count(*) AS row_count
FROM player_profiles WHERE position IS NOT NULL GROUP BY position
