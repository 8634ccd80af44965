-- Parcels scanned as mis-sorted at a site: one row per (waybill, site).
SELECT DISTINCT waybill, site, type AS issue_type
FROM issue_parcel
WHERE type = 'Wrong Sorting'
