SELECT row_number() OVER (ORDER BY s.place) AS place, destination, avg_difficulty, flights
FROM station_summary s
WHERE destination IS NOT NULL
ORDER BY s.place
LIMIT 5
