SELECT injury_reason,
    regexp_replace(lower(injury_reason), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS reason_norm,
    -- The keywords of each injury group, in the order in which the groups are tried.
    CASE
        WHEN regexp_matches(
            reason_norm, 'muscle|strain|tear|fiber|hamstring|calf|adductor|groin|quadriceps|fatigue|stiffness|sore'
        ) THEN 'muscle'
        WHEN regexp_matches(reason_norm, 'ligament|acl|mcl|cruciate|syndesm|collateral|sprain')
            THEN 'ligament'
        WHEN regexp_matches(reason_norm, 'tendon|achilles|patellar|tendinitis|tendinopathy|heel')
            THEN 'tendon'
        WHEN regexp_matches(reason_norm, 'meniscus|cartilage|joint|capsular|patella|kneecap|hip|knee')
            THEN 'joint_cartilage'
        WHEN regexp_matches(reason_norm, 'fracture|broken|crack|stress|bone|splinter|fissure|toe|shin')
            THEN 'bone_fracture'
        WHEN regexp_matches(reason_norm, 'bruise|contusion|knock|impact|dead leg')
            THEN 'contusion_bruise'
        WHEN regexp_matches(reason_norm, 'back|spine|lumbar|cervical|disc|vertebra')
            THEN 'spine_back'
        WHEN regexp_matches(reason_norm, 'surgery|arthroscopy|operation|post')
            THEN 'surgery_postop'
        WHEN regexp_matches(reason_norm, 'flu|virus|infection|covid|corona|pneumonia|ill|fever|influenza')
            THEN 'illness_infection'
        WHEN regexp_matches(reason_norm, 'heart|lung|kidney|cancer|tumor|blood|stroke|depression|appendectomy|eye|head')
            THEN 'other_medical'
        ELSE 'unknown'
    END AS injury_group,
    count(*) AS spells
FROM player_injuries WHERE injury_reason IS NOT NULL GROUP BY injury_reason
