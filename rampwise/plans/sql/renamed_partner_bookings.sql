SELECT pnr_id AS record_locator, company_id, as_flight_number(flight_number) AS flight_number,
       as_date(scheduled_departure_date_local) AS scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       pax AS total_pax, lap_infants AS lap_child_count, basic_econ_pax AS basic_economy_pax,
       basic_economy_flag AS is_basic_economy, child_flag AS is_child,
       stroller AS is_stroller_user, received_at
FROM partner_bookings
