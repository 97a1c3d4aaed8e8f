SELECT row_id, destination, place, day, neg_slack_minutes, transfer_bag_ratio, special_needs_ratio,
       pax_load_factor, difficulty_score, difficulty_class
FROM scored_table
JOIN top_destinations USING (destination)
