-- Base rows and distinct valid updates, each with what follows it under the same flight key.
SELECT * REPLACE (max(row_id) OVER same_key AS row_id),
       count(*) FILTER (change_type = 'upsert') OVER in_order AS version_no,
       lead(updated_at) OVER in_order AS valid_to
FROM (
  SELECT * EXCLUDE (sched_dep_hour), 'upsert' AS change_type FROM distinct_flights
  UNION BY NAME
  SELECT * REPLACE (
           as_flight_number(flight_number) AS flight_number,
           as_date(scheduled_departure_date_local) AS scheduled_departure_date_local,
           as_time(scheduled_departure_datetime_local) AS scheduled_departure_datetime_local,
           as_time(scheduled_arrival_datetime_local) AS scheduled_arrival_datetime_local,
           as_time(actual_departure_datetime_local) AS actual_departure_datetime_local,
           as_time(actual_arrival_datetime_local) AS actual_arrival_datetime_local,
           as_number(total_seats) AS total_seats,
           as_number(scheduled_ground_time_minutes) AS scheduled_ground_time_minutes,
           as_number(actual_ground_time_minutes) AS actual_ground_time_minutes,
           as_number(minimum_turn_minutes) AS minimum_turn_minutes)
  FROM flight_updates
  WHERE updated_at IS NOT NULL AND change_type IN ('upsert', 'delete'))
WINDOW same_key AS (
         PARTITION BY company_id, flight_number, scheduled_departure_date_local,
                scheduled_departure_station_code, scheduled_arrival_station_code),
       in_order AS (same_key ORDER BY updated_at NULLS FIRST, update_id)
