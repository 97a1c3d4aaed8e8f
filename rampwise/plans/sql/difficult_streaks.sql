SELECT company_id, flight_number, origin, destination, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS days, avg(difficulty_score) AS avg_difficulty
FROM (
  SELECT *, day - dense_rank() OVER (PARTITION BY company_id, flight_number, origin, destination
                                     ORDER BY day)::INTEGER AS run
  FROM scored_table
  WHERE difficulty_class = 'Difficult')
GROUP BY company_id, flight_number, origin, destination, run
HAVING count(DISTINCT day) >= 3
