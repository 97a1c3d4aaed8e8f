WITH rotation AS (
  SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY leaves, row_id) AS leg
  FROM flight_timings
  WHERE leaves IS NOT NULL
)
SELECT b.row_id, a.row_id AS inbound_row_id, b.tail_number,
       a.arrival_delay AS inbound_arrival_delay, b.departure_delay,
       if(a.landed IS NULL, NULL,
          greatest(0, date_diff('microsecond', b.leaves, a.landed) / 6e7 + b.minimum_turn_minutes))
         AS knock_on_minutes
FROM rotation a
JOIN rotation b ON a.tail_number = b.tail_number AND a.leg + 1 = b.leg
WHERE a.destination = b.origin AND b.leaves BETWEEN a.lands AND a.lands + INTERVAL 1 DAY
