SELECT d.destination, d.day, count(*) FILTER (d.day - f.day <= 6) AS flights_7d,
       avg(difficulty_score) FILTER (d.day - f.day <= 6) AS avg_difficulty_7d,
       100e0 * count(*) FILTER (d.day - f.day <= 6 AND difficulty_class = 'Difficult') / flights_7d
         AS pct_difficult_7d,
       avg(difficulty_score) FILTER (d.day - f.day > 6) AS prior_avg_difficulty,
       avg_difficulty_7d - prior_avg_difficulty AS trend
FROM (SELECT DISTINCT destination, day FROM scored_table) d
JOIN scored_table f ON d.destination = f.destination AND d.day - f.day BETWEEN 0 AND 13
GROUP BY d.destination, d.day
