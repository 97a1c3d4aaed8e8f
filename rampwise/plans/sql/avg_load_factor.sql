SELECT avg(pax_load_factor) AS avg_load_factor
FROM feature_table
