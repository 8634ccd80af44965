-- Status of each parcel that arrived by 2023-07-31, from scans dated up to then.
WITH ev AS (
    SELECT waybill, 'arrival' AS kind, arrival_date AS day FROM arrival WHERE arrival_date <= DATE '2023-07-31'
    UNION ALL SELECT waybill, 'attempt', delivery_date FROM delivery WHERE delivery_date <= DATE '2023-07-31'
    UNION ALL SELECT waybill, 'signed', scan_date FROM signed_scans WHERE scan_date <= DATE '2023-07-31'
    UNION ALL SELECT waybill, 'returned', return_date FROM return_scans WHERE return_date <= DATE '2023-07-31'
    UNION ALL SELECT waybill, 'issue', scan_date FROM issue_parcel WHERE scan_date <= DATE '2023-07-31'
)
SELECT waybill,
       CASE WHEN bool_or(kind = 'signed') THEN 'signed' WHEN bool_or(kind = 'returned') THEN 'returned'
            WHEN bool_or(kind = 'attempt') THEN 'attempted' ELSE 'at_site' END AS status,
       MAX(day) AS last_event_date
FROM ev GROUP BY waybill HAVING bool_or(kind = 'arrival')
