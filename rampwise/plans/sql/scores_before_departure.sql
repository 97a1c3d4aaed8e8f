WITH cutoffs AS (
  SELECT *, scheduled_departure_datetime_local - INTERVAL 60 MINUTE AS cutoff FROM clean_flights
), booked AS (
  SELECT row_id, cutoff, b.*
  FROM cutoffs f
  JOIN received_bookings b
    ON f.company_id IS NOT DISTINCT FROM b.company_id
   AND f.flight_number IS NOT DISTINCT FROM b.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM b.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM b.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM b.scheduled_arrival_station_code
   AND received_at <= cutoff
), passengers AS (
  SELECT row_id, sum(total_pax) AS pax, sum(child_count + lap_child_count + stroller_users) AS needs
  FROM booked
  GROUP BY row_id
), requests AS (
  SELECT row_id, count(*) AS ssr
  FROM (SELECT DISTINCT row_id, cutoff, record_locator, flight_number,
                        scheduled_departure_date_local
        FROM booked) l
  JOIN received_remarks r
    ON l.record_locator IS NOT DISTINCT FROM r.record_locator
   AND l.flight_number IS NOT DISTINCT FROM r.flight_number
   AND l.scheduled_departure_date_local IS NOT DISTINCT FROM r.scheduled_departure_date_local
   AND received_at <= cutoff AND is_request
  GROUP BY row_id
), checked_in AS (
  SELECT row_id, count(DISTINCT bag_tag_unique_number) AS tags,
         count(*) FILTER (is_transfer) AS transfers
  FROM cutoffs f
  JOIN transfer_bag_flags b
    ON f.company_id IS NOT DISTINCT FROM b.company_id
   AND f.flight_number IS NOT DISTINCT FROM b.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM b.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM b.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM b.scheduled_arrival_station_code
   AND received_at <= cutoff
  GROUP BY row_id
), early AS (
  SELECT row_id, day, coalesce(pax, 0) AS early_pax, coalesce(tags, 0) AS early_bags,
         coalesce(ssr, 0) AS early_ssr, difficulty_class AS final_class,
         neg_slack_minutes AS slack, if(tags > 0, least(1, transfers / tags), 0) AS transfer,
         if(pax > 0, least(1, greatest(0, (needs + early_ssr) / pax)), 0) AS special,
         if(total_seats > 0, least(1, greatest(0, early_pax / total_seats)), 0) AS seated
  FROM scored_table
  LEFT JOIN passengers USING (row_id)
  LEFT JOIN requests USING (row_id)
  LEFT JOIN checked_in USING (row_id)
), ranks AS (
  SELECT row_id, day, feature,
         if(count(DISTINCT x) OVER peers = 1, 0,
            (rank() OVER (peers ORDER BY x) + count(*) OVER (peers ORDER BY x)) / 2
            / count(*) OVER peers) AS pr
  FROM (UNPIVOT early ON slack, transfer, special, seated INTO NAME feature VALUE x)
  WHERE day IS NOT NULL
  WINDOW peers AS (PARTITION BY day, feature)
), scores AS (
  SELECT row_id,
         0.25e0 * max(pr) FILTER (feature = 'slack')
         + 0.25e0 * max(pr) FILTER (feature = 'transfer')
         + 0.2e0 * max(pr) FILTER (feature = 'special')
         + 0.2e0 * max(pr) FILTER (feature = 'seated') AS early_score
  FROM ranks
  GROUP BY row_id
)
SELECT row_id, day, early_pax, early_bags, early_ssr, early_score,
       CASE WHEN day IS NULL THEN NULL
            WHEN count(*) OVER rising - 1 >= 0.75 * (count(*) OVER peers - 1) THEN 'Difficult'
            WHEN rank() OVER rising - 1 <= 0.25 * (count(*) OVER peers - 1) THEN 'Easy'
            ELSE 'Medium' END AS early_class,
       final_class
FROM early
LEFT JOIN scores USING (row_id)
WINDOW peers AS (PARTITION BY day), rising AS (PARTITION BY day ORDER BY early_score)
