SELECT scope, row_id, destination,
       max(z) FILTER (feature = 'neg_slack_minutes') AS neg_slack_minutes_z,
       max(z) FILTER (feature = 'transfer_bag_ratio') AS transfer_bag_ratio_z,
       max(z) FILTER (feature = 'special_needs_ratio') AS special_needs_ratio_z,
       max(z) FILTER (feature = 'pax_load_factor') AS pax_load_factor_z
FROM (
  SELECT *, if(min(x) OVER peers = max(x) OVER peers, 0,
               (x - avg(x) OVER peers) / stddev_pop(x) OVER peers) AS z
  FROM (SELECT *, unnest(['overall', 'destination']) AS scope FROM feature_values)
  WHERE day IS NOT NULL AND (scope = 'overall' OR destination IS NOT NULL)
  WINDOW peers AS (PARTITION BY scope, feature, if(scope = 'overall', NULL, destination)))
GROUP BY ALL
