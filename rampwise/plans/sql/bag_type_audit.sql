SELECT *, 100e0 * bag_rows / sum(bag_rows) OVER (PARTITION BY origin) AS pct_of_origin
FROM (
  SELECT scheduled_departure_station_code AS origin, lower(as_stripped(bag_type)) AS bag_type_text,
         is_transfer, count(*) AS bag_rows, count(DISTINCT bag_tag_unique_number) AS distinct_tags
  FROM transfer_bag_flags
  GROUP BY ALL)
