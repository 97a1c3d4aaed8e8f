SELECT 'ssr' AS cohort, count(delay) FILTER (high) AS high_flights,
       count(delay) FILTER (NOT high) AS low_flights, avg(delay) FILTER (high) AS high_delay,
       avg(delay) FILTER (NOT high) AS low_delay, high_delay - low_delay AS delay_difference
FROM (SELECT ssr_total > 10 AS high, departure_delay_minutes AS delay FROM feature_table)
