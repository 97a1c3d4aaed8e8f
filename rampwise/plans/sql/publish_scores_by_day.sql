SELECT day, count(*) AS flights, count(DISTINCT row_id) AS distinct_row_ids,
       count(difficulty_score) AS scored_flights,
       count(*) FILTER (difficulty_class = 'Difficult') AS difficult_flights,
       sum(difficulty_score) AS score_sum, max(daily_rank) AS max_daily_rank
FROM scored_table
GROUP BY day
