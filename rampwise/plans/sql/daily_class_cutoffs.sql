SELECT day, count(*) AS flights, quantile_cont(difficulty_score, 0.25) AS easy_cut,
       quantile_cont(difficulty_score, 0.75) AS difficult_cut,
       count(*) FILTER (difficulty_class = 'Easy') AS easy_flights,
       count(*) FILTER (difficulty_class = 'Medium') AS medium_flights,
       count(*) FILTER (difficulty_class = 'Difficult') AS difficult_flights
FROM scored_table
WHERE day IS NOT NULL
GROUP BY day
