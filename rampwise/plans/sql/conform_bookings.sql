SELECT 'bookings' AS source, record_locator, * EXCLUDE (record_locator)
FROM booking_measures
UNION ALL
SELECT 'partner_bookings', record_locator,
       company_id, flight_number, scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       if(sum(as_number(total_pax)) OVER () = 0, 1, as_number(total_pax)),
       as_number(lap_child_count),
       if(sum(as_number(basic_economy_pax)) OVER () = 0,
          as_flag(is_basic_economy), as_number(basic_economy_pax)),
       if(sum(as_number(is_child)) OVER () = 0, as_flag(is_child), as_number(is_child)),
       if(sum(as_number(is_stroller_user)) OVER () = 0,
          as_flag(is_stroller_user), as_number(is_stroller_user))
FROM renamed_partner_bookings
