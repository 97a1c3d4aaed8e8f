WITH RECURSIVE turns AS (
  SELECT b.row_id, k.inbound_row_id, b.minimum_turn_minutes,
         date_diff('microsecond', a.lands, b.leaves) / 6e7 AS gap_minutes
  FROM flight_timings b
  LEFT JOIN aircraft_knock_on k ON k.row_id = b.row_id
  LEFT JOIN flight_timings a ON a.row_id = k.inbound_row_id
  WHERE b.tail_number IS NOT NULL AND b.leaves IS NOT NULL
), shifts AS (
  SELECT row_id, 0e0 AS shift_minutes FROM turns WHERE inbound_row_id IS NULL
  UNION ALL
  SELECT t.row_id, greatest(0, s.shift_minutes + t.minimum_turn_minutes + 10 - t.gap_minutes)
  FROM shifts s
  JOIN turns t ON t.inbound_row_id = s.row_id
), endangered AS (
  SELECT inbound_row_id AS row_id, count(*) AS connections, sum(passengers) AS passengers
  FROM passenger_connections
  LEFT JOIN shifts a ON a.row_id = inbound_row_id
  LEFT JOIN shifts b ON b.row_id = outbound_row_id
  WHERE scheduled_minutes >= 30
    AND scheduled_minutes + coalesce(b.shift_minutes, 0) - coalesce(a.shift_minutes, 0) < 30
  GROUP BY inbound_row_id
)
SELECT row_id, inbound_row_id, gap_minutes, shift_minutes,
       coalesce(connections, 0) AS endangered_connections,
       coalesce(passengers, 0) AS endangered_passengers
FROM turns
JOIN shifts USING (row_id)
LEFT JOIN endangered USING (row_id)
