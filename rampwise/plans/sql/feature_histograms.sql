WITH cells AS (
  UNPIVOT (SELECT departure_delay_minutes, slack_minutes, transfer_bag_ratio, special_needs_ratio,
                  pax_load_factor
           FROM feature_table)
  ON COLUMNS(*) INTO NAME metric VALUE x
), bins AS (
  SELECT *, unnest(range(30))::INTEGER AS bin
  FROM (SELECT metric, min(x) - if(min(x) = max(x), 0.5e0, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5e0, 0) AS hi
        FROM cells
        GROUP BY metric)
)
SELECT metric, bin, lo + bin * (hi - lo) / 30 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
       count(*) FILTER (least(29, floor((x - lo) * 30 / (hi - lo))) = bin) AS flights
FROM bins
JOIN cells USING (metric)
GROUP BY metric, bin, lo, hi
