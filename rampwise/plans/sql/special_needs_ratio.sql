SELECT row_id, total_pax, special_needs_numer, special_needs_ratio
FROM feature_table
