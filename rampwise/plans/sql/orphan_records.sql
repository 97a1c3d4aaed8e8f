WITH keyed AS (
  SELECT feed, scheduled_departure_date_local AS day,
         json_array(record_locator, flight_number, day) AS leg,
         json_array(company_id, flight_number, day, scheduled_departure_station_code,
                    scheduled_arrival_station_code) AS flight
  FROM (SELECT 'flights' AS feed, * FROM clean_flights
        UNION ALL BY NAME SELECT 'bookings' AS feed, * FROM booking_measures
        UNION ALL BY NAME SELECT 'bags' AS feed, * FROM transfer_bag_flags
        UNION ALL BY NAME SELECT 'remarks' AS feed, * FROM ssr_flags)
), counted AS (
  SELECT feed, day, count(*) FILTER (feed = 'flights') OVER (PARTITION BY flight) AS flight_rows,
         count(*) FILTER (feed = 'bookings') OVER (PARTITION BY flight) AS booking_rows,
         count(*) FILTER (feed = 'bags') OVER (PARTITION BY flight) AS bag_rows,
         count(*) FILTER (feed = 'bookings') OVER (PARTITION BY leg) AS leg_rows
  FROM keyed
), outcomes(check_name, day, failed) AS (
  SELECT 'booking_without_flight', day, flight_rows = 0 FROM counted WHERE feed = 'bookings'
  UNION ALL SELECT 'bag_without_flight', day, flight_rows = 0 FROM counted WHERE feed = 'bags'
  UNION ALL SELECT 'remark_without_booking', day, leg_rows = 0 FROM counted WHERE feed = 'remarks'
  UNION ALL
  SELECT unnest(['flight_without_bookings', 'flight_without_bags', 'flight_key_repeated']), day,
         unnest([booking_rows = 0, bag_rows = 0, flight_rows > 1])
  FROM counted
  WHERE feed = 'flights'
)
SELECT check_name, day, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM outcomes
GROUP BY ALL
