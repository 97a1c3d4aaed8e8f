SELECT avg(departure_delay_minutes) AS avg_departure_delay_minutes,
       100 * avg((departure_delay_minutes > 0)::INTEGER) AS pct_departures_late
FROM feature_table
