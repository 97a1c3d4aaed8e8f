SELECT row_id, scheduled_arrival_station_code AS destination, listed IS NOT NULL AS listed,
       iso_country_code
FROM flights
LEFT JOIN (SELECT *, true AS listed FROM airports)
  ON scheduled_arrival_station_code IS NOT DISTINCT FROM airport_iata_code
