WITH RECURSIVE ties AS (
  SELECT unnest([inbound_row_id, outbound_row_id]) AS src,
         unnest([outbound_row_id, inbound_row_id]) AS dst
  FROM passenger_connections
), labels(row_id, group_id) USING KEY (row_id) AS (
  SELECT row_id, row_id FROM distinct_flights
  UNION ALL
  SELECT dst, min(changed.group_id)
  FROM labels changed
  JOIN ties ON src = changed.row_id
  JOIN recurring.labels known ON dst = known.row_id
  WHERE changed.group_id < known.group_id
  GROUP BY dst
)
SELECT row_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_flights,
       sum(coalesce(risks, 0)) OVER (PARTITION BY group_id)::BIGINT AS group_at_risk
FROM labels
LEFT JOIN (SELECT outbound_row_id AS row_id, count(*) FILTER (at_risk) AS risks
           FROM passenger_connections
           GROUP BY ALL) USING (row_id)
