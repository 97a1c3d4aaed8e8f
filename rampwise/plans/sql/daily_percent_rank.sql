SELECT row_id, day,
       max(pr) FILTER (feature = 'neg_slack_minutes') AS neg_slack_minutes_pr,
       max(pr) FILTER (feature = 'transfer_bag_ratio') AS transfer_bag_ratio_pr,
       max(pr) FILTER (feature = 'special_needs_ratio') AS special_needs_ratio_pr,
       max(pr) FILTER (feature = 'pax_load_factor') AS pax_load_factor_pr,
       0e0 AS basic_econ_ratio_pr
FROM (
  SELECT row_id, day, feature,
         CASE WHEN day IS NULL THEN NULL
              WHEN count(DISTINCT x) OVER peers = 1 THEN 0
              ELSE (rank() OVER (peers ORDER BY x)
                    + (count(*) OVER (PARTITION BY day, feature, x) - 1) / 2) / count(*) OVER peers
         END AS pr
  FROM feature_values
  WINDOW peers AS (PARTITION BY day, feature))
GROUP BY ALL
