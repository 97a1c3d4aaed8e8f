SELECT row_id, neg_slack_minutes, transfer_bag_ratio, special_needs_ratio, pax_load_factor,
       difficulty_score
FROM scored_table
WHERE difficulty_score IS NOT NULL
