WITH RECURSIVE passing AS (
  SELECT src, dst
  FROM (SELECT inbound_row_id AS src, row_id AS dst FROM aircraft_knock_on
        UNION SELECT inbound_row_id, outbound_row_id FROM passenger_connections)
  JOIN flight_timings a ON a.row_id = src
  JOIN flight_timings b ON b.row_id = dst
  WHERE a.departure_delay > 0 AND a.arrival_delay > 0 AND b.departure_delay > 0
    AND b.leaves > a.leaves
), paths(row_id, depth, source) AS (
  SELECT src, 0::BIGINT, src FROM passing WHERE src NOT IN (SELECT dst FROM passing)
  UNION
  SELECT dst, depth + 1, source FROM paths JOIN passing ON src = row_id
)
SELECT row_id, max(depth) AS depth, min(source) AS source_row_id, departure_delay
FROM paths
JOIN flight_timings USING (row_id)
GROUP BY ALL
