SELECT 'top_destination' AS metric, place, destination, avg_difficulty AS figure
FROM top_destinations
UNION ALL SELECT 'pct_tight_turn', 1, NULL, pct_flights_tight_turn FROM tight_turn_share
UNION ALL SELECT cohort || '_delay_impact', 1, NULL, delay_difference FROM cohort_delay_impact
UNION ALL SELECT 'avg_load_factor', 1, NULL, avg(pax_load_factor) FROM feature_table
