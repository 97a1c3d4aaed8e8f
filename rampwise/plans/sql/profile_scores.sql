WITH cells AS (
  SELECT *
  FROM (SELECT row_id AS flight, day,
               COLUMNS('^(row_id|sched_dep_hour|total_.*|ssr_.*|pax_load_factor|stroller_users)$')
                 ::DOUBLE,
               COLUMNS('(_minutes|_count|_ratio|_numer|economy_pax|transfer_bags)$')::DOUBLE
        FROM feature_table)
  UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (flight, day))))
), ranks AS (
  SELECT flight, feature,
         CASE WHEN day IS NULL THEN NULL
              WHEN count(DISTINCT x) OVER peers <= 1 THEN 0
              WHEN x IS NOT NULL
                THEN (rank() OVER rising + count(x) OVER rising) / 2 / count(x) OVER peers
         END AS pr
  FROM cells
  WHERE feature IN (SELECT feature FROM score_weights)
  WINDOW peers AS (PARTITION BY day, feature),
         rising AS (PARTITION BY day, feature ORDER BY x NULLS LAST)
), scores AS (
  SELECT profile_name, row_id, day,
         list_reduce(list(weight * if(r.flight IS NULL, 0, pr) ORDER BY term_no, w.feature),
                     lambda total, term: total + term) AS score
  FROM feature_table f
  JOIN score_weights w ON true
  LEFT JOIN ranks r ON r.flight = f.row_id AND r.feature = w.feature
  GROUP BY profile_name, row_id, day
)
SELECT profile_name, row_id, day, score AS difficulty_score,
       if(day IS NULL OR score IS NULL, NULL,
          row_number() OVER (peers ORDER BY score DESC NULLS LAST, row_id)) AS daily_rank,
       CASE WHEN day IS NULL THEN NULL
            WHEN count(score) OVER peers = 0 THEN 'Medium'
            WHEN score IS NULL THEN NULL
            WHEN count(score) OVER rising - 1 >= 0.75 * (count(score) OVER peers - 1)
              THEN 'Difficult'
            WHEN rank() OVER rising - 1 <= 0.25 * (count(score) OVER peers - 1) THEN 'Easy'
            ELSE 'Medium' END AS difficulty_class
FROM scores
WINDOW peers AS (PARTITION BY profile_name, day),
       rising AS (PARTITION BY profile_name, day ORDER BY score NULLS LAST)
