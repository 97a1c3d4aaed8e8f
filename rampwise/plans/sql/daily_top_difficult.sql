SELECT day, daily_rank, row_id, company_id, flight_number, scheduled_departure_station_code,
       scheduled_arrival_station_code, neg_slack_minutes, transfer_bag_ratio, special_needs_ratio,
       pax_load_factor, difficulty_score, difficulty_class
FROM scored_table
WHERE daily_rank <= 15
