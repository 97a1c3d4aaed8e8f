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
         as_number(minimum_turn_minutes) AS minimum_turn_minutes),
       hour(as_time(flights.scheduled_departure_datetime_local))::INTEGER AS sched_dep_hour
FROM flights
