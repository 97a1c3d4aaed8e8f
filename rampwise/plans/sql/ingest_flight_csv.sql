WITH cells AS (
  SELECT file_id, line_no, name,
         if(cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
                     '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
            NULL, cell) AS text
  FROM (
    SELECT *, fields[list_position(header, name)] AS cell
    FROM (SELECT l.*, h.fields AS header, unnest(list_distinct(h.fields)) AS name
          FROM delivered_lines l
          JOIN delivered_lines h ON l.file_id = h.file_id AND h.line_no = 1
          JOIN validate_csv_deliveries v ON l.file_id = v.file_id AND accepted
          WHERE l.line_no <> 1 AND len(l.fields) <= len(h.fields)))
), typed AS (
  SELECT *, as_time(text) AS moment, as_number(text) AS number FROM cells
)
SELECT file_id, line_no, max(text) FILTER (name = 'company_id') AS company_id,
       max(as_flight_number(text)) FILTER (name = 'flight_number') AS flight_number,
       max(moment::DATE) FILTER (name = 'scheduled_departure_date_local')
         AS scheduled_departure_date_local,
       max(text) FILTER (name = 'scheduled_departure_station_code')
         AS scheduled_departure_station_code,
       max(text) FILTER (name = 'scheduled_arrival_station_code') AS scheduled_arrival_station_code,
       max(moment) FILTER (name = 'scheduled_departure_datetime_local')
         AS scheduled_departure_datetime_local,
       max(moment) FILTER (name = 'scheduled_arrival_datetime_local')
         AS scheduled_arrival_datetime_local,
       max(moment) FILTER (name = 'actual_departure_datetime_local')
         AS actual_departure_datetime_local,
       max(moment) FILTER (name = 'actual_arrival_datetime_local') AS actual_arrival_datetime_local,
       max(number) FILTER (name = 'total_seats') AS total_seats,
       max(number) FILTER (name = 'scheduled_ground_time_minutes') AS scheduled_ground_time_minutes,
       max(number) FILTER (name = 'actual_ground_time_minutes') AS actual_ground_time_minutes,
       max(number) FILTER (name = 'minimum_turn_minutes') AS minimum_turn_minutes,
       max(text) FILTER (name = 'fleet_type') AS fleet_type,
       max(text) FILTER (name = 'tail_number') AS tail_number
FROM typed
GROUP BY file_id, line_no
