WITH cells AS (
  SELECT 'flights' AS table_name, column_name, cell
  FROM flights UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
  UNION ALL
  SELECT 'bookings', column_name, cell
  FROM bookings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (received_at))))
  UNION ALL
  SELECT 'bags', column_name, cell
  FROM bags UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (received_at))))
  UNION ALL
  SELECT 'remarks', column_name, cell
  FROM remarks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (received_at))))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length,
       CASE WHEN ends_with(column_name, '_local') THEN count(cell) - count(as_time(cell))
            WHEN ends_with(column_name, '_minutes')
                 OR column_name IN ('total_seats', 'total_pax', 'lap_child_count')
              THEN count(cell) - count(as_number_or_null(cell)) END AS unreadable_count
FROM cells
GROUP BY table_name, column_name
