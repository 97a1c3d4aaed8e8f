SELECT row_id, day, difficulty_score, daily_rank
FROM scored_table
