SELECT row_id, total_pax, total_seats, pax_load_factor
FROM feature_table
