-- Booking rows with their settled measures, the stated passengers and the time of receipt.
SELECT company_id, as_flight_number(flight_number) AS flight_number,
       as_date(scheduled_departure_date_local) AS scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code, record_locator,
       if(sum(as_number(b.total_pax)) OVER () = 0, 1, as_number(b.total_pax)) AS total_pax,
       as_number(lap_child_count) AS lap_child_count,
       as_flag(is_basic_economy) AS basic_economy_pax,
       if(sum(as_number(is_child)) OVER () = 0,
          as_flag(is_child), as_number(is_child)) AS child_count,
       if(sum(as_number(is_stroller_user)) OVER () = 0,
          as_flag(is_stroller_user), as_number(is_stroller_user)) AS stroller_users,
       as_number(b.total_pax) AS stated_pax, received_at
FROM bookings b
