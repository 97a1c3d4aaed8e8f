WITH turns AS (
  SELECT fleet_type, scheduled_departure_station_code AS origin,
         actual_departure_datetime_local <= scheduled_departure_datetime_local AS punctual,
         actual_ground_time_minutes AS ground, minimum_turn_minutes AS minimum
  FROM clean_flights
  WHERE ground > 0 AND minimum > 0
)
SELECT fleet_type, origin, count(*) AS turns, count(*) FILTER (punctual) AS punctual_turns,
       avg(minimum) FILTER (punctual) AS avg_minimum_turn,
       quantile_cont(ground, 0.1) FILTER (punctual) AS p10_ground_minutes,
       quantile_cont(ground, 0.5) FILTER (punctual) AS p50_ground_minutes,
       quantile_cont(ground - minimum, 0.5) FILTER (punctual) AS p50_excess_minutes,
       count(*) FILTER (punctual AND ground < minimum) AS below_minimum_turns,
       100 * avg((ground < minimum)::INTEGER) FILTER (punctual) AS pct_below_minimum
FROM turns
GROUP BY fleet_type, origin
