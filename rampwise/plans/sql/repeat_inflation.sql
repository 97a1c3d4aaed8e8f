WITH copies AS (
  SELECT * EXCLUDE (total_pax), n AS booking_rows, 1 AS kept_booking_rows,
         if(sum(n * as_number(total_pax)) OVER () = 0, 1, as_number(total_pax)) AS pax
  FROM (SELECT * EXCLUDE (received_at), count(*) AS n FROM bookings GROUP BY ALL)
  UNION ALL BY NAME
  SELECT *, n AS bag_rows, 1 AS kept_bag_rows,
         regexp_matches(lower(bag_type), 'transfer|xfer|xfr|conn') AS is_transfer
  FROM (SELECT * EXCLUDE (received_at), count(*) AS n FROM bags GROUP BY ALL)
)
SELECT company_id, as_flight_number(flight_number) AS flight_number,
       as_date(scheduled_departure_date_local) AS scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       coalesce(sum(booking_rows - kept_booking_rows), 0)::BIGINT AS extra_booking_rows,
       coalesce(sum(booking_rows * pax), 0) AS total_pax, coalesce(sum(pax), 0) AS total_pax_once,
       coalesce(sum(bag_rows - kept_bag_rows), 0)::BIGINT AS extra_bag_rows,
       coalesce(sum(bag_rows) FILTER (is_transfer), 0)::BIGINT AS transfer_bags,
       count(*) FILTER (is_transfer) AS transfer_bags_once
FROM copies
GROUP BY ALL
HAVING max(n) > 1
