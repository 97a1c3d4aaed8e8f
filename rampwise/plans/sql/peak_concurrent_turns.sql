WITH turns AS (
  SELECT row_id, scheduled_departure_station_code AS origin, scheduled_departure_date_local AS day,
         scheduled_departure_datetime_local AS ends,
         ends - to_minutes(ceil(minimum_turn_minutes)::BIGINT) AS starts
  FROM clean_flights
  WHERE origin IS NOT NULL AND day IS NOT NULL AND ends IS NOT NULL
    AND minimum_turn_minutes > 0 AND minimum_turn_minutes <= 1440
  QUALIFY row_id = max(row_id) OVER (
    PARTITION BY company_id, flight_number, day, origin, scheduled_arrival_station_code)
), levels AS (
  SELECT a.row_id, a.origin, a.day, a.starts, count(*) AS under_way
  FROM turns a
  JOIN turns b
    ON a.origin = b.origin AND a.day = b.day AND b.starts <= a.starts AND a.starts < b.ends
  GROUP BY ALL
)
SELECT origin, day, count(*) AS turns, max(under_way) AS peak_turns,
       first(starts ORDER BY under_way DESC, starts) AS peak_at
FROM levels
GROUP BY origin, day
