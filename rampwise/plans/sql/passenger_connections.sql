WITH legs AS (
  SELECT record_locator,
         json_array(company_id, flight_number, scheduled_departure_date_local,
         scheduled_departure_station_code, scheduled_arrival_station_code) AS flight,
         sum(total_pax) AS pax
  FROM booking_measures
  WHERE record_locator IS NOT NULL
  GROUP BY record_locator, flight
  QUALIFY count(*) OVER (PARTITION BY record_locator) <= 8
), journeys AS (
  SELECT *, row_number() OVER (PARTITION BY record_locator ORDER BY leaves, row_id) AS leg
  FROM legs
  JOIN flight_timings USING (flight)
  WHERE leaves IS NOT NULL
)
SELECT a.row_id AS inbound_row_id, b.row_id AS outbound_row_id, b.origin AS station,
       count(*) AS bookings, sum(b.pax) AS passengers,
       date_diff('microsecond', a.lands, b.leaves) / 6e7 AS scheduled_minutes,
       date_diff('microsecond', a.landed, b.departed) / 6e7 AS actual_minutes,
       coalesce(b.departed < a.landed + INTERVAL 30 MINUTE, false) AS at_risk
FROM journeys a
JOIN journeys b ON a.record_locator = b.record_locator AND a.leg + 1 = b.leg
WHERE a.destination = b.origin AND b.leaves BETWEEN a.lands AND a.lands + INTERVAL 1 DAY
GROUP BY ALL
