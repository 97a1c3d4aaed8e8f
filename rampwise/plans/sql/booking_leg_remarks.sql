SELECT l.*, special_service_request, coalesce(COLUMNS('^is_.*'), false) AS "\0"
FROM booking_legs l
LEFT JOIN ssr_flags r
  ON l.record_locator IS NOT DISTINCT FROM r.record_locator
 AND l.flight_number IS NOT DISTINCT FROM r.flight_number
 AND l.scheduled_departure_date_local IS NOT DISTINCT FROM r.scheduled_departure_date_local
