SELECT difficulty_class, count(*) AS flights, count(delay) AS known_delays,
       avg(delay) AS avg_departure_delay, quantile_cont(delay, 0.5) AS p50_delay,
       quantile_cont(delay, 0.9) AS p90_delay, 100 * avg((delay > 0)::INTEGER) AS pct_late,
       100e0 * count(*) FILTER (delay > 0) / nullif(sum(count(*) FILTER (delay > 0)) OVER (), 0)
         AS pct_of_all_late,
       avg(arrival_delay_minutes) AS avg_arrival_delay
FROM (SELECT *, departure_delay_minutes AS delay FROM scored_table)
GROUP BY difficulty_class
