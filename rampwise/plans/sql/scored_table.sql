-- The feature table with ranks, score, daily rank and class.
SELECT f.*, s.* EXCLUDE (row_id, day),
       if(f.day IS NULL, NULL, row_number() OVER (peers ORDER BY difficulty_score DESC, f.row_id))
         AS daily_rank,
       CASE WHEN f.day IS NULL THEN NULL
            WHEN count(*) OVER rising - 1 >= 0.75 * (count(*) OVER peers - 1) THEN 'Difficult'
            WHEN rank() OVER rising - 1 <= 0.25 * (count(*) OVER peers - 1) THEN 'Easy'
            ELSE 'Medium' END AS difficulty_class
FROM feature_table f
JOIN weighted_scores s ON f.row_id = s.row_id
WINDOW peers AS (PARTITION BY f.day), rising AS (PARTITION BY f.day ORDER BY difficulty_score)
