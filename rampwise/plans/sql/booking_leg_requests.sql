SELECT l.*, count(is_request) AS remark_rows,
       count(*) FILTER (is_request) AS ssr_total, count(*) FILTER (is_wheelchair) AS ssr_wheelchair,
       count(*) FILTER (is_umnr) AS ssr_umnr, count(*) FILTER (is_medical) AS ssr_medical,
       count(*) FILTER (is_blind) AS ssr_blind, count(*) FILTER (is_deaf) AS ssr_deaf,
       count(*) FILTER (is_pet) AS ssr_pet
FROM booking_legs l
LEFT JOIN ssr_flags r
  ON l.record_locator IS NOT DISTINCT FROM r.record_locator
 AND l.flight_number IS NOT DISTINCT FROM r.flight_number
 AND l.scheduled_departure_date_local IS NOT DISTINCT FROM r.scheduled_departure_date_local
GROUP BY ALL
