SELECT * REPLACE (
         as_flight_number(flight_number) AS flight_number,
         as_date(scheduled_departure_date_local) AS scheduled_departure_date_local),
       coalesce(regexp_matches(lower(bag_type), 'transfer|xfer|xfr|conn'), false) AS is_transfer
FROM bags
