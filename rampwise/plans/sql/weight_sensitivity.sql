SELECT profile_name, b.difficulty_class AS base_class, p.difficulty_class AS profile_class,
       count(*) AS flights, avg(abs(p.daily_rank - b.daily_rank)) AS avg_abs_rank_shift,
       max(abs(p.daily_rank - b.daily_rank)) AS max_abs_rank_shift,
       count(*) FILTER (p.daily_rank <= 15 AND b.daily_rank <= 15) AS kept_in_top_list
FROM profile_scores p
JOIN scored_table b USING (row_id)
WHERE b.day IS NOT NULL
GROUP BY ALL
