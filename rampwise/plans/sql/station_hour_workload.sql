SELECT *, row_number() OVER (PARTITION BY origin, day
                             ORDER BY difficult_flights DESC, total_pax DESC, sched_dep_hour) = 1
            AS is_peak
FROM (
  SELECT origin, day, sched_dep_hour, count(*) AS flights,
         count(*) FILTER (difficulty_class = 'Difficult') AS difficult_flights,
         sum(total_pax) AS total_pax, sum(total_bags)::BIGINT AS total_bags,
         sum(transfer_bags)::BIGINT AS transfer_bags, sum(ssr_wheelchair)::BIGINT AS ssr_wheelchair,
         sum(ssr_umnr)::BIGINT AS ssr_umnr
  FROM scored_table
  WHERE origin IS NOT NULL AND day IS NOT NULL AND sched_dep_hour IS NOT NULL
  GROUP BY ALL)
