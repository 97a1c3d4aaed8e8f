SELECT * EXCLUDE (received_at)
FROM received_remarks
