SELECT row_id, scheduled_departure_datetime_local, scheduled_departure_date_local AS day
FROM clean_flights
