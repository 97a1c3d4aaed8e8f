SELECT p.*, ssr_total, ssr_wheelchair, ssr_umnr, ssr_medical, ssr_blind, ssr_deaf, ssr_pet
FROM pnr_rollup p
JOIN ssr_rollup s
  ON p.company_id IS NOT DISTINCT FROM s.company_id
 AND p.flight_number IS NOT DISTINCT FROM s.flight_number
 AND p.scheduled_departure_date_local IS NOT DISTINCT FROM s.scheduled_departure_date_local
 AND p.scheduled_departure_station_code IS NOT DISTINCT FROM s.scheduled_departure_station_code
 AND p.scheduled_arrival_station_code IS NOT DISTINCT FROM s.scheduled_arrival_station_code
