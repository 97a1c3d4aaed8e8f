SELECT * EXCLUDE (row_id, update_id, updated_at, change_type, version_no, valid_to),
       row_id, update_id
FROM flight_entries
WHERE valid_to IS NULL AND change_type = 'upsert'
