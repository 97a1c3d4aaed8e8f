WITH cells AS (
  SELECT row_id, unnest(range(6)) AS position,
         unnest(['neg_slack_minutes', 'transfer_bag_ratio', 'special_needs_ratio',
                 'pax_load_factor', 'difficulty_score', 'departure_delay_minutes']) AS variable,
         unnest([neg_slack_minutes, transfer_bag_ratio, special_needs_ratio,
                 pax_load_factor, difficulty_score, departure_delay_minutes]) AS x
  FROM scored_table
), pairs AS (
  SELECT a.variable AS variable_a, b.variable AS variable_b,
         if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
  FROM cells a
  JOIN cells b ON a.row_id = b.row_id AND a.position < b.position
), ranked AS (
  SELECT *, rank() OVER (pair ORDER BY x) + count(x) OVER (pair ORDER BY x) AS x_rank,
         rank() OVER (pair ORDER BY y) + count(y) OVER (pair ORDER BY y) AS y_rank
  FROM pairs
  WINDOW pair AS (PARTITION BY variable_a, variable_b)
)
SELECT variable_a, variable_b, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr(x_rank, y_rank) FILTER (x IS NOT NULL)) AS spearman
FROM ranked
GROUP BY variable_a, variable_b
