-- Every cleaned flight column, every measure and every feature.
SELECT f.*,
       m.* EXCLUDE (row_id, company_id, flight_number, scheduled_departure_date_local,
       scheduled_departure_station_code, scheduled_arrival_station_code),
       f.scheduled_departure_date_local AS day,
       f.scheduled_departure_station_code AS origin,
       f.scheduled_arrival_station_code AS destination,
       scheduled_ground_time_minutes - minimum_turn_minutes AS slack_minutes,
       minimum_turn_minutes - scheduled_ground_time_minutes AS neg_slack_minutes,
       child_count + lap_child_count + stroller_users + ssr_total AS special_needs_numer,
       if(total_bags > 0, least(1, transfer_bags / total_bags), 0) AS transfer_bag_ratio,
       if(total_pax > 0, least(1, greatest(0, special_needs_numer / total_pax)), 0)
         AS special_needs_ratio,
       if(total_seats > 0, least(1, greatest(0, total_pax / total_seats)), 0) AS pax_load_factor,
       if(total_pax > 0, least(1, ssr_wheelchair / total_pax), 0) AS wheelchair_ratio,
       if(total_pax > 0, least(1, ssr_umnr / total_pax), 0) AS umnr_ratio,
       if(total_pax > 0, least(1, ssr_medical / total_pax), 0) AS medical_ratio,
       if(total_pax > 0, least(1, ssr_blind / total_pax), 0) AS blind_ratio,
       if(total_pax > 0, least(1, ssr_deaf / total_pax), 0) AS deaf_ratio,
       if(total_pax > 0, least(1, ssr_pet / total_pax), 0) AS pet_ratio,
       date_diff('microsecond', scheduled_departure_datetime_local, actual_departure_datetime_local)
         / 6e7 AS departure_delay_minutes,
       date_diff('microsecond', scheduled_arrival_datetime_local, actual_arrival_datetime_local)
         / 6e7 AS arrival_delay_minutes
FROM clean_flights f
JOIN flight_master m ON f.row_id = m.row_id
