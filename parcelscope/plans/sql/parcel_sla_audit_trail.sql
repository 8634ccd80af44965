-- Every arrival fact row with the reason behind its SASC and vendor-return flags.
-- uses: arrival_matches
SELECT
    waybill,
    site_name AS site,
    arrival_date,
    CASE WHEN site_key IS NULL THEN 'MISSING' WHEN site_type IS NULL THEN 'NONE' ELSE site_type END AS site_type,
    signed_date,
    CAST(date_diff('day', arrival_date, signed_date) AS INTEGER) AS sign_lag_days,
    CAST(CASE WHEN issue_type IS DISTINCT FROM 'Wrong Sorting'
               AND NOT COALESCE(waybill LIKE '%E' OR waybill LIKE '%ES', FALSE)
               AND site_name IS DISTINCT FROM pickup_site THEN 1 ELSE 0 END AS INTEGER) AS in_sasc_kpi,
    CAST(CASE WHEN sasc_reason IN ('next_day', 'saturday_allowance', 'same_day') THEN 1 ELSE 0 END AS INTEGER)
        AS sasc,
    sasc_reason,
    sender,
    sender_flag,
    return_date,
    CAST(date_diff('day', arrival_date, return_date) AS INTEGER) AS return_lag_days,
    CAST(CASE WHEN NOT COALESCE(waybill LIKE '%E' OR waybill LIKE '%ES', FALSE) AND signed_time IS NULL AND sender_flag = 0
              THEN 1 ELSE 0 END AS INTEGER) AS in_return_kpi,
    CAST(CASE WHEN return_reason = 'returned_on_time' THEN 1 ELSE 0 END AS INTEGER) AS ontime_return,
    return_reason
FROM (
    SELECT *,
        CASE
            WHEN site_type = 'D2' AND dayofweek(arrival_date) <> 6
                 AND date_diff('day', arrival_date, signed_date) <= 1 THEN 'next_day'
            WHEN site_key = 'D2' AND dayofweek(arrival_date) = 6
                 AND date_diff('day', arrival_date, signed_date) <= 2 THEN 'saturday_allowance'
            WHEN site_key <> 'D2' AND signed_date = arrival_date THEN 'same_day'
            WHEN signed_date IS NULL THEN 'unsigned'
            WHEN site_key IS NULL THEN 'site_not_listed'
            ELSE 'outside_allowance'
        END AS sasc_reason,
        CASE
            WHEN signed_time IS NOT NULL THEN 'signed'
            WHEN date_diff('day', arrival_date, return_date) <= 7 THEN 'returned_on_time'
            WHEN return_date IS NULL THEN 'not_returned'
            ELSE 'returned_late'
        END AS return_reason,
        CAST(CASE WHEN sender IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT') THEN 1 ELSE 0 END AS INTEGER)
            AS sender_flag
    FROM arrival_matches
) AS m
