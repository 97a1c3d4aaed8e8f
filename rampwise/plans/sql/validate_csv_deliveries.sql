SELECT file_id, missing = '' AS accepted, missing AS missing_key_columns,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (line_no <> 1 AND blank) AS blank_lines,
       count(*) FILTER (line_no <> 1 AND NOT blank AND coalesce(len(fields) > len(header), true))
         AS malformed_lines,
       count(*) FILTER (line_no <> 1 AND len(fields) < len(header)) AS short_lines
FROM (
  SELECT l.*, coalesce(h.fields, []) AS header,
         coalesce(array_to_string(list_filter(
           ['company_id', 'flight_number', 'scheduled_departure_date_local',
            'scheduled_departure_station_code', 'scheduled_arrival_station_code'],
           lambda name: NOT list_contains(coalesce(h.fields, []), name)), ','), '') AS missing
  FROM delivered_lines l
  LEFT JOIN delivered_lines h ON l.file_id = h.file_id AND h.line_no = 1)
GROUP BY file_id, missing
