SELECT 'load_vs_delay' AS chart, row_id, pax_load_factor AS x, departure_delay_minutes AS y
FROM scored_table
WHERE departure_delay_minutes IS NOT NULL
UNION ALL
SELECT 'transfer_vs_difficulty', row_id, transfer_bag_ratio, difficulty_score
FROM scored_table
WHERE difficulty_score IS NOT NULL
