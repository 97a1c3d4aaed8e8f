SELECT row_id, day, difficulty_score, difficulty_class
FROM scored_table
