SELECT company_id, flight_number, scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code,
       count(DISTINCT bag_tag_unique_number) AS total_bags,
       count(*) FILTER (is_transfer) AS transfer_bags
FROM transfer_bag_flags
GROUP BY ALL
