SELECT * EXCLUDE (stated_pax, received_at)
FROM received_bookings
