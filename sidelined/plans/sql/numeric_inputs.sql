-- The names of the numeric model inputs.
SELECT unnest([
    'nb_on_pitch', 'subed_in', 'subed_out', 'goals', 'assists', 'yellow_cards', 'goals_conceded', 'height', 'age',
    'days_missed_bone_fracture', 'days_missed_contusion_bruise', 'days_missed_illness_infection',
    'days_missed_joint_cartilage', 'days_missed_ligament', 'days_missed_muscle', 'days_missed_other_medical',
    'days_missed_spine_back', 'days_missed_surgery_postop', 'days_missed_tendon', 'days_missed_unknown',
    'total_days_missed'
]) AS feature
