WITH countries AS (
  SELECT airport_iata_code AS station, min(iso_country_code) AS country FROM airports GROUP BY ALL
), extended AS (
  SELECT f.*,
         if(total_pax > 0, least(1, greatest(0, basic_economy_pax / total_pax)), 0)
           AS basic_econ_ratio,
         row_id IN (SELECT row_id FROM tight_turns) AS is_tight_turn,
         a.country <> b.country AS is_international
  FROM feature_table f
  LEFT JOIN countries a ON a.station = f.origin
  LEFT JOIN countries b ON b.station = f.destination
), cells AS (
  SELECT row_id, day, unnest(range(7)) AS term,
         unnest([0.25e0, 0.25e0, 0.2e0, 0.2e0, 0.1e0, 0.1e0, 0.1e0]) AS weight,
         unnest([neg_slack_minutes, transfer_bag_ratio, special_needs_ratio, pax_load_factor,
                 basic_econ_ratio, is_tight_turn::DOUBLE, is_international::DOUBLE]) AS x
  FROM extended
  WHERE day IS NOT NULL
), ranks AS (
  SELECT *, CASE WHEN count(DISTINCT x) OVER peers <= 1 THEN 0
                 WHEN x IS NOT NULL
                   THEN (rank() OVER rising + count(x) OVER rising) / 2 / count(x) OVER peers
            END AS pr
  FROM cells
  WINDOW peers AS (PARTITION BY day, term), rising AS (PARTITION BY day, term ORDER BY x NULLS LAST)
), scores AS (
  SELECT row_id, list(pr ORDER BY term) AS prs,
         list_reduce(list(weight * pr ORDER BY term), lambda total, part: total + part) AS score
  FROM ranks
  GROUP BY row_id
)
SELECT row_id, day, basic_econ_ratio, is_tight_turn, is_international,
       prs[5] AS basic_econ_ratio_pr, prs[6] AS is_tight_turn_pr, prs[7] AS is_international_pr,
       score AS difficulty_score,
       if(score IS NULL, NULL, row_number() OVER (peers ORDER BY score DESC NULLS LAST, row_id))
         AS daily_rank,
       CASE WHEN day IS NULL THEN NULL
            WHEN count(score) OVER peers = 0 THEN 'Medium'
            WHEN score IS NULL THEN NULL
            WHEN count(score) OVER rising - 1 >= 0.75 * (count(score) OVER peers - 1)
              THEN 'Difficult'
            WHEN rank() OVER rising - 1 <= 0.25 * (count(score) OVER peers - 1) THEN 'Easy'
            ELSE 'Medium' END AS difficulty_class
FROM extended
LEFT JOIN scores USING (row_id)
WINDOW peers AS (PARTITION BY day), rising AS (PARTITION BY day ORDER BY score NULLS LAST)
