WITH ranks AS (
  SELECT row_id, day, origin, feature,
         if(count(DISTINCT x) OVER peers = 1, 0,
            (rank() OVER (peers ORDER BY x) + count(*) OVER (peers ORDER BY x)) / 2
            / count(*) OVER peers) AS pr
  FROM feature_values
  WHERE day IS NOT NULL
  WINDOW peers AS (PARTITION BY day, origin, feature)
), scores AS (
  SELECT row_id, day, origin,
         0.25e0 * max(pr) FILTER (feature = 'neg_slack_minutes')
         + 0.25e0 * max(pr) FILTER (feature = 'transfer_bag_ratio')
         + 0.2e0 * max(pr) FILTER (feature = 'special_needs_ratio')
         + 0.2e0 * max(pr) FILTER (feature = 'pax_load_factor') AS score
  FROM ranks
  GROUP BY ALL
)
SELECT row_id, day, origin, count(*) OVER peers AS station_flights, score AS difficulty_score,
       row_number() OVER (peers ORDER BY score DESC, row_id) AS station_rank,
       CASE WHEN count(*) OVER rising - 1 >= 0.75 * (count(*) OVER peers - 1) THEN 'Difficult'
            WHEN rank() OVER rising - 1 <= 0.25 * (count(*) OVER peers - 1) THEN 'Easy'
            ELSE 'Medium' END AS difficulty_class
FROM scores
WINDOW peers AS (PARTITION BY day, origin), rising AS (PARTITION BY day, origin ORDER BY score)
UNION ALL BY NAME
SELECT row_id, day, origin FROM feature_table WHERE day IS NULL
