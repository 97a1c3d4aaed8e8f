SELECT *
FROM station_summary
WHERE place <= 10
