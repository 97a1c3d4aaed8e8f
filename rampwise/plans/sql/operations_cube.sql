SELECT grouping(company_id) = 1 AS all_carriers, grouping(origin) = 1 AS all_origins,
       grouping(day) = 1 AS all_days, company_id, origin, day, count(*) AS flights,
       count(DISTINCT destination) AS destinations, sum(total_pax) AS total_pax,
       sum(total_bags)::BIGINT AS total_bags, sum(ssr_total)::BIGINT AS ssr_total,
       avg(difficulty_score) AS avg_difficulty,
       100e0 * count(*) FILTER (difficulty_class = 'Difficult') / count(*) AS pct_difficult,
       avg(departure_delay_minutes) AS avg_departure_delay
FROM scored_table
GROUP BY CUBE (company_id, origin, day)
HAVING count(*) > 0
