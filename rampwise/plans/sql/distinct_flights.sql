SELECT *
FROM clean_flights
QUALIFY row_id = max(row_id) OVER (
  PARTITION BY company_id, flight_number, scheduled_departure_date_local,
         scheduled_departure_station_code, scheduled_arrival_station_code)
