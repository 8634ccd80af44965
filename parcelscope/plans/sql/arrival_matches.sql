-- Arrival rows with every matching signature, mis-sort mark, site row, return and sender.
SELECT a.waybill, a.arrival_date, a.site_name, a.cod,
       s.signed_time, s.scan_date AS signed_date,
       w.issue_type, st.site AS site_key, st.type AS site_type,
       r.return_date, r.pickup_site, se.sender
FROM arrival a
LEFT JOIN signed_scans s ON s.waybill = a.waybill AND s.site = a.site_name
LEFT JOIN (
    SELECT DISTINCT waybill, site, type AS issue_type FROM issue_parcel WHERE type = 'Wrong Sorting'
) w ON w.waybill = a.waybill AND w.site = a.site_name
LEFT JOIN site st ON st.site = a.site_name
LEFT JOIN return_scans r ON r.waybill = a.waybill AND r.site = a.site_name
LEFT JOIN sender se ON se.waybill = a.waybill
