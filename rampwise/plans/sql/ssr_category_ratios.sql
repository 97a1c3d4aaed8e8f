SELECT row_id, total_pax, wheelchair_ratio, umnr_ratio, medical_ratio, blind_ratio, deaf_ratio,
       pet_ratio
FROM feature_table
