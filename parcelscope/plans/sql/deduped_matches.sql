-- Arrival rows matched to one signature, return and sender row per join key: the earliest
-- signature and return, and the least sender name.
SELECT a.waybill, a.arrival_date, a.site_name, a.cod,
       s.signed_time, s.scan_date AS signed_date,
       w.issue_type, st.site AS site_key, st.type AS site_type,
       r.return_date, r.pickup_site, se.sender
FROM arrival a
LEFT JOIN (SELECT * FROM signed_scans QUALIFY row_number() OVER (PARTITION BY waybill, site ORDER BY signed_time, scan_date) = 1) s
       ON s.waybill = a.waybill AND s.site = a.site_name
LEFT JOIN (SELECT DISTINCT waybill, site, type AS issue_type FROM issue_parcel WHERE type = 'Wrong Sorting') w
       ON w.waybill = a.waybill AND w.site = a.site_name
LEFT JOIN site st ON st.site = a.site_name
LEFT JOIN (SELECT * FROM return_scans
           QUALIFY row_number() OVER (PARTITION BY waybill, site ORDER BY return_time, pickup_site, return_date) = 1) r
       ON r.waybill = a.waybill AND r.site = a.site_name
LEFT JOIN (SELECT waybill, MIN(sender) AS sender FROM sender GROUP BY waybill) se ON se.waybill = a.waybill
