SELECT *,
       if(total_seats > 0, least(1, greatest(0, (own_pax + partner_pax) / total_seats)), 0)
         AS combined_load_factor,
       total_seats > 0 AND own_pax + partner_pax > total_seats AS oversold
FROM (
  SELECT row_id, total_seats,
         sum(if(source = 'bookings', total_pax, 0)) AS own_pax,
         sum(if(source = 'partner_bookings', total_pax, 0)) AS partner_pax,
         count(DISTINCT record_locator) AS pnr_count
  FROM clean_flights f
  LEFT JOIN conform_bookings b
    ON f.company_id IS NOT DISTINCT FROM b.company_id
   AND f.flight_number IS NOT DISTINCT FROM b.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM b.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM b.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM b.scheduled_arrival_station_code
  GROUP BY ALL)
