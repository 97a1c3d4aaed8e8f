-- The four workload features, one row per flight and feature.
UNPIVOT (
  SELECT row_id, day, origin, destination,
         neg_slack_minutes, transfer_bag_ratio, special_needs_ratio, pax_load_factor
  FROM feature_table)
ON neg_slack_minutes, transfer_bag_ratio, special_needs_ratio, pax_load_factor
INTO NAME feature VALUE x
