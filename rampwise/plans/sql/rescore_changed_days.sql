WITH merged AS (
  SELECT f.company_id, f.flight_number, f.scheduled_departure_date_local,
         f.scheduled_departure_station_code, f.scheduled_arrival_station_code,
         row_number() OVER (ORDER BY row_id NULLS LAST, update_id) AS flight,
         f.scheduled_departure_date_local AS day,
         minimum_turn_minutes - scheduled_ground_time_minutes AS slack,
         if(total_bags > 0, least(1, transfer_bags / total_bags), 0) AS transfer,
         child_count + lap_child_count + stroller_users + ssr_total AS needs,
         if(total_pax > 0, least(1, greatest(0, needs / total_pax)), 0) AS special,
         if(total_seats > 0 AND total_pax > 0, least(1, total_pax / total_seats), 0) AS seated
  FROM upsert_flight_updates f
  LEFT JOIN booking_and_request_totals p
    ON f.company_id IS NOT DISTINCT FROM p.company_id
   AND f.flight_number IS NOT DISTINCT FROM p.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM p.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM p.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM p.scheduled_arrival_station_code
  LEFT JOIN bag_rollup b
    ON f.company_id IS NOT DISTINCT FROM b.company_id
   AND f.flight_number IS NOT DISTINCT FROM b.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM b.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM b.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM b.scheduled_arrival_station_code
), ranks AS (
  SELECT flight, feature,
         if(count(DISTINCT x) OVER peers = 1, 0,
            (rank() OVER (peers ORDER BY x) + count(*) OVER (peers ORDER BY x)) / 2
            / count(*) OVER peers) AS pr
  FROM (UNPIVOT merged ON slack, transfer, special, seated INTO NAME feature VALUE x)
  WHERE day IS NOT NULL
  WINDOW peers AS (PARTITION BY day, feature)
), scores AS (
  SELECT flight,
         0.25e0 * max(pr) FILTER (feature = 'slack')
         + 0.25e0 * max(pr) FILTER (feature = 'transfer')
         + 0.2e0 * max(pr) FILTER (feature = 'special')
         + 0.2e0 * max(pr) FILTER (feature = 'seated') AS difficulty_score
  FROM ranks
  GROUP BY flight
)
SELECT company_id, flight_number, scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code, difficulty_score,
       if(day IS NULL, NULL, row_number() OVER (peers ORDER BY difficulty_score DESC, flight))
         AS daily_rank,
       CASE WHEN day IS NULL THEN NULL
            WHEN count(*) OVER rising - 1 >= 0.75 * (count(*) OVER peers - 1) THEN 'Difficult'
            WHEN rank() OVER rising - 1 <= 0.25 * (count(*) OVER peers - 1) THEN 'Easy'
            ELSE 'Medium' END AS difficulty_class,
       EXISTS (SELECT 1 FROM flight_entries e
               WHERE update_id IS NOT NULL
                 AND e.scheduled_departure_date_local IS NOT DISTINCT FROM merged.day) AS rescored
FROM merged
LEFT JOIN scores USING (flight)
WINDOW peers AS (PARTITION BY day), rising AS (PARTITION BY day ORDER BY difficulty_score)
