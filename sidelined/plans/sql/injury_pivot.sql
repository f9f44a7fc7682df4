-- uses: injury_totals
SELECT player_id, season_id,
    sum(if(injury_group = 'bone_fracture', total_days_missed, 0)) AS days_missed_bone_fracture,
    sum(if(injury_group = 'contusion_bruise', total_days_missed, 0)) AS days_missed_contusion_bruise,
    sum(if(injury_group = 'illness_infection', total_days_missed, 0)) AS days_missed_illness_infection,
    sum(if(injury_group = 'joint_cartilage', total_days_missed, 0)) AS days_missed_joint_cartilage,
    sum(if(injury_group = 'ligament', total_days_missed, 0)) AS days_missed_ligament,
    sum(if(injury_group = 'muscle', total_days_missed, 0)) AS days_missed_muscle,
    sum(if(injury_group = 'other_medical', total_days_missed, 0)) AS days_missed_other_medical,
    sum(if(injury_group = 'spine_back', total_days_missed, 0)) AS days_missed_spine_back,
    sum(if(injury_group = 'surgery_postop', total_days_missed, 0)) AS days_missed_surgery_postop,
    sum(if(injury_group = 'tendon', total_days_missed, 0)) AS days_missed_tendon,
    sum(if(injury_group = 'unknown', total_days_missed, 0)) AS days_missed_unknown
FROM injury_totals WHERE NOT over_limit GROUP BY ALL
