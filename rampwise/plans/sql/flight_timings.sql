-- Each flight key once, under short names.
SELECT row_id, tail_number, minimum_turn_minutes, origin, destination,
       json_array(company_id, flight_number, day, origin, destination) AS flight,
       scheduled_departure_datetime_local AS leaves, scheduled_arrival_datetime_local AS lands,
       actual_departure_datetime_local AS departed, actual_arrival_datetime_local AS landed,
       departure_delay_minutes AS departure_delay, arrival_delay_minutes AS arrival_delay
FROM feature_table
WHERE row_id IN (SELECT row_id FROM distinct_flights)
