SELECT l.company_id, l.flight_number, l.scheduled_departure_date_local,
       l.scheduled_departure_station_code, l.scheduled_arrival_station_code,
       coalesce(sum(COLUMNS('^ssr_.*')), 0)::BIGINT AS "\0"
FROM booking_legs l
LEFT JOIN (
  SELECT record_locator, count(*) FILTER (is_request) AS ssr_total,
         count(*) FILTER (is_wheelchair) AS ssr_wheelchair, count(*) FILTER (is_umnr) AS ssr_umnr,
         count(*) FILTER (is_medical) AS ssr_medical, count(*) FILTER (is_blind) AS ssr_blind,
         count(*) FILTER (is_deaf) AS ssr_deaf, count(*) FILTER (is_pet) AS ssr_pet
  FROM ssr_flags
  GROUP BY ALL) r ON l.record_locator IS NOT DISTINCT FROM r.record_locator
GROUP BY ALL
