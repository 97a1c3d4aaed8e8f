WITH carried AS (
  SELECT f.*, bag_tag_unique_number AS tag, bool_or(is_transfer) AS is_transfer
  FROM transfer_bag_flags
  JOIN flight_timings f ON flight = json_array(
    company_id, flight_number, scheduled_departure_date_local,
    scheduled_departure_station_code, scheduled_arrival_station_code)
  WHERE bag_tag_unique_number IS NOT NULL
  GROUP BY ALL
), traced AS (
  SELECT b.row_id, a.row_id AS feeder, date_diff('microsecond', a.lands, b.leaves) / 6e7 AS gap
  FROM carried b
  LEFT JOIN carried a
    ON a.tag = b.tag AND a.destination = b.origin AND a.row_id <> b.row_id
   AND b.leaves BETWEEN a.lands AND a.lands + INTERVAL 1 DAY
  WHERE b.is_transfer
  QUALIFY row_number() OVER (PARTITION BY b.row_id, b.tag ORDER BY a.lands DESC, a.row_id DESC) = 1
)
SELECT row_id, count(*) AS transfer_tags, count(feeder) AS traced_tags,
       count(DISTINCT feeder) AS feeder_flights, min(gap) AS tightest_minutes,
       count(*) FILTER (gap < 45) AS rush_tags
FROM traced
GROUP BY row_id
