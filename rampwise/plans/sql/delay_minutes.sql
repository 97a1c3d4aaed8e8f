SELECT row_id, COLUMNS('_datetime_local$'), departure_delay_minutes, arrival_delay_minutes
FROM feature_table
