SELECT company_id, flight_number, scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       version_no, update_id, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       total_seats, scheduled_ground_time_minutes, actual_departure_datetime_local
FROM flight_entries
WHERE change_type = 'upsert'
