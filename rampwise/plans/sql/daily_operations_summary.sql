SELECT day, origin, count(*) AS flights, count(departure_delay_minutes) AS known_delays,
       avg(departure_delay_minutes) AS avg_departure_delay_minutes,
       100 * avg((departure_delay_minutes > 0)::INTEGER) AS pct_departures_late,
       count(*) FILTER (scheduled_ground_time_minutes <= minimum_turn_minutes + 10)
         AS n_flights_tight_turn,
       100e0 * n_flights_tight_turn / count(*) AS pct_flights_tight_turn,
       avg(transfer_bags / total_bags) FILTER (total_bags > 0) AS avg_transfer_bag_ratio,
       avg(pax_load_factor) AS avg_load_factor
FROM feature_table
GROUP BY day, origin
