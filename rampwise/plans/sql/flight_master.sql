SELECT row_id, f.company_id, f.flight_number, f.scheduled_departure_date_local,
       f.scheduled_departure_station_code, f.scheduled_arrival_station_code,
       coalesce(COLUMNS('^(.*_pax|.*_count|stroller_users|ssr_.*|.*_bags)$'), 0) AS "\0"
FROM clean_flights f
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
