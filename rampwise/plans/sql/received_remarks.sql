-- Remarks with their request flags and the time of receipt.
SELECT record_locator, as_flight_number(flight_number) AS flight_number,
       as_date(scheduled_departure_date_local) AS scheduled_departure_date_local,
       special_service_request, text NOT IN ('', 'NONE', 'NAN') AS is_request,
       list_has_any(words, ['WCHC', 'WCHR', 'WCHS']) AS is_wheelchair,
       list_contains(words, 'UMNR') AS is_umnr,
       list_has_any(words, ['MEDA', 'STCR', 'OXYG']) AS is_medical,
       list_contains(words, 'BLND') AS is_blind,
       list_contains(words, 'DEAF') AS is_deaf,
       list_has_any(words, ['PETC', 'SVAN']) AS is_pet,
       received_at
FROM (
  SELECT *, upper(coalesce(special_service_request, '')) AS text,
         regexp_extract_all(text, '[\pL\pN_]+') AS words
  FROM remarks)
