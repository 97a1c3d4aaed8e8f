SELECT company_id, flight_number, scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       sum(COLUMNS('^ssr_.*'))::BIGINT AS "\0"
FROM booking_leg_requests
GROUP BY ALL
