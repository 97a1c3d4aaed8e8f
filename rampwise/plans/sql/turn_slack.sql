SELECT row_id, scheduled_ground_time_minutes, minimum_turn_minutes, slack_minutes, neg_slack_minutes
FROM feature_table
