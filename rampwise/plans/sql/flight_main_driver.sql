SELECT * EXCLUDE (largest),
       CASE largest WHEN 0 THEN NULL
                    WHEN slack_part THEN 'neg_slack_minutes'
                    WHEN transfer_part THEN 'transfer_bag_ratio'
                    WHEN special_needs_part THEN 'special_needs_ratio'
                    ELSE 'pax_load_factor' END AS main_driver,
       largest / nullif(difficulty_score, 0) AS main_driver_share
FROM (
  SELECT row_id, day, difficulty_score, 0.25e0 * neg_slack_minutes_pr AS slack_part,
         0.25e0 * transfer_bag_ratio_pr AS transfer_part,
         0.2e0 * special_needs_ratio_pr AS special_needs_part,
         0.2e0 * pax_load_factor_pr AS load_part,
         greatest(slack_part, transfer_part, special_needs_part, load_part) AS largest
  FROM scored_table
  WHERE difficulty_class = 'Difficult')
