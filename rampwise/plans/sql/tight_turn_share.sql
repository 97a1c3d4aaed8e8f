SELECT count(*) FILTER (tight) AS n_flights_tight_turn,
       100 * avg(tight::INTEGER) AS pct_flights_tight_turn
FROM (SELECT scheduled_ground_time_minutes <= minimum_turn_minutes + 10 AS tight FROM clean_flights)
