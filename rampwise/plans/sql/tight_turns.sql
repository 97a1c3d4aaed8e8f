SELECT row_id, as_date(scheduled_departure_date_local) AS day,
       scheduled_departure_station_code AS origin, scheduled_arrival_station_code AS destination,
       as_number(scheduled_ground_time_minutes) - as_number(minimum_turn_minutes) AS slack_minutes,
       slack_minutes < 0 AS below_minimum,
       as_number_or_null(scheduled_ground_time_minutes) IS NOT NULL
         AND as_number_or_null(minimum_turn_minutes) IS NOT NULL AS inputs_readable
FROM flights
WHERE as_number(scheduled_ground_time_minutes) <= as_number(minimum_turn_minutes) + 10
