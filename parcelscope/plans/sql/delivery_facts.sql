-- Delivery facts: every attempt scored for same-day collection and runsheet closure.
WITH issue_days AS (
    SELECT DISTINCT waybill, site, scan_date FROM issue_parcel
)
SELECT
    d.waybill,
    d.site,
    d.delivery_date,
    s.scan_date AS signed_date,
    i.scan_date AS issue_date,
    CAST(CASE WHEN s.scan_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS cr,
    CAST(1 AS INTEGER) AS delivery_volume,
    CAST(CASE WHEN s.scan_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS volume_collected,
    CASE WHEN am.cod <= 0 THEN 'Prepaid' ELSE 'COD' END AS parcel_type,
    CASE WHEN d.waybill LIKE '%E' OR d.waybill LIKE '%ES' THEN 'ECONOMY' ELSE 'STANDARD' END AS shipment_type,
    CAST(CASE WHEN s.scan_date IS NOT NULL OR i.scan_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS runsheet_closed
FROM delivery d
LEFT JOIN issue_days i ON i.waybill = d.waybill AND i.site = d.site AND i.scan_date = d.delivery_date
LEFT JOIN signed_scans s ON s.waybill = d.waybill AND s.site = d.site AND s.scan_date = d.delivery_date
LEFT JOIN amount am ON am.waybill = d.waybill
