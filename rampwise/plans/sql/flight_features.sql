SELECT row_id, day, slack_minutes, neg_slack_minutes, transfer_bag_ratio, special_needs_ratio,
       pax_load_factor, special_needs_numer, departure_delay_minutes, arrival_delay_minutes
FROM feature_table
