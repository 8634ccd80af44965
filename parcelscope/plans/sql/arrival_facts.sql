-- Arrival facts: every arrival row scored for same-day collection and on-time return.
-- uses: arrival_matches
SELECT
    waybill,
    arrival_date,
    site_name,
    signed_time,
    CASE WHEN cod > 0 THEN 'COD' ELSE 'Prepaid' END AS parcel_type,
    CAST(CASE WHEN issue_type = 'Wrong Sorting' THEN 1 ELSE 0 END AS INTEGER) AS wrong_sorting_flag,
    CAST(CASE
        WHEN site_type = 'D2' AND dayofweek(arrival_date) <> 6
             AND date_diff('day', arrival_date, signed_date) <= 1 THEN 1
        WHEN site_key = 'D2' AND dayofweek(arrival_date) = 6
             AND date_diff('day', arrival_date, signed_date) <= 2 THEN 1
        WHEN site_key <> 'D2' AND signed_date = arrival_date THEN 1
        ELSE 0 END AS INTEGER) AS sasc,
    CAST(CASE WHEN signed_time IS NULL
               AND date_diff('day', arrival_date, return_date) <= 7 THEN 1 ELSE 0 END AS INTEGER) AS ontime_return,
    CAST(CASE WHEN sender IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT') THEN 1 ELSE 0 END AS INTEGER)
        AS sender_flag,
    CAST(1 AS INTEGER) AS arrived_volume,
    CASE WHEN waybill LIKE '%E' OR waybill LIKE '%ES' THEN 'ECONOMY' ELSE 'STANDARD' END AS shipment_type,
    CAST(CASE WHEN signed_date IS NULL THEN 1 ELSE 0 END AS INTEGER) AS return_vol,
    CAST(CASE WHEN site_name = pickup_site THEN 1 ELSE 0 END AS INTEGER) AS pickupsite_flag
FROM arrival_matches
