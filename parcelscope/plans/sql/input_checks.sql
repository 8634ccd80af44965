-- Not-null, key and orphan-waybill breaches per table and check.
WITH arrived AS (SELECT DISTINCT waybill FROM arrival)
SELECT 'arrival' AS table_name, 'not_null:waybill' AS "check", CAST(COUNT(*) FILTER (WHERE waybill IS NULL) AS BIGINT) AS violations FROM arrival
UNION ALL SELECT 'arrival', 'not_null:site_name', COUNT(*) FILTER (WHERE site_name IS NULL) FROM arrival
UNION ALL SELECT 'arrival', 'not_null:arrival_date', COUNT(*) FILTER (WHERE arrival_date IS NULL) FROM arrival
UNION ALL SELECT 'arrival', 'not_null:cod', COUNT(*) FILTER (WHERE cod IS NULL) FROM arrival
UNION ALL SELECT 'arrival', 'not_null:arrival_time', COUNT(*) FILTER (WHERE arrival_time IS NULL) FROM arrival
UNION ALL SELECT 'sender', 'not_null:waybill', COUNT(*) FILTER (WHERE waybill IS NULL) FROM sender
UNION ALL SELECT 'sender', 'not_null:sender', COUNT(*) FILTER (WHERE sender IS NULL) FROM sender
UNION ALL SELECT 'return_scans', 'not_null:waybill', COUNT(*) FILTER (WHERE waybill IS NULL) FROM return_scans
UNION ALL SELECT 'return_scans', 'not_null:site', COUNT(*) FILTER (WHERE site IS NULL) FROM return_scans
UNION ALL SELECT 'return_scans', 'not_null:return_time', COUNT(*) FILTER (WHERE return_time IS NULL) FROM return_scans
UNION ALL SELECT 'return_scans', 'not_null:return_date', COUNT(*) FILTER (WHERE return_date IS NULL) FROM return_scans
UNION ALL SELECT 'return_scans', 'not_null:pickup_site', COUNT(*) FILTER (WHERE pickup_site IS NULL) FROM return_scans
UNION ALL SELECT 'signed_scans', 'not_null:waybill', COUNT(*) FILTER (WHERE waybill IS NULL) FROM signed_scans
UNION ALL SELECT 'signed_scans', 'not_null:site', COUNT(*) FILTER (WHERE site IS NULL) FROM signed_scans
UNION ALL SELECT 'signed_scans', 'not_null:signed_time', COUNT(*) FILTER (WHERE signed_time IS NULL) FROM signed_scans
UNION ALL SELECT 'signed_scans', 'not_null:scan_date', COUNT(*) FILTER (WHERE scan_date IS NULL) FROM signed_scans
UNION ALL SELECT 'issue_parcel', 'not_null:waybill', COUNT(*) FILTER (WHERE waybill IS NULL) FROM issue_parcel
UNION ALL SELECT 'issue_parcel', 'not_null:site', COUNT(*) FILTER (WHERE site IS NULL) FROM issue_parcel
UNION ALL SELECT 'issue_parcel', 'not_null:type', COUNT(*) FILTER (WHERE type IS NULL) FROM issue_parcel
UNION ALL SELECT 'issue_parcel', 'not_null:scan_date', COUNT(*) FILTER (WHERE scan_date IS NULL) FROM issue_parcel
UNION ALL SELECT 'delivery', 'not_null:waybill', COUNT(*) FILTER (WHERE waybill IS NULL) FROM delivery
UNION ALL SELECT 'delivery', 'not_null:site', COUNT(*) FILTER (WHERE site IS NULL) FROM delivery
UNION ALL SELECT 'delivery', 'not_null:delivery_date', COUNT(*) FILTER (WHERE delivery_date IS NULL) FROM delivery
UNION ALL SELECT 'delivery', 'not_null:delivery_time', COUNT(*) FILTER (WHERE delivery_time IS NULL) FROM delivery
UNION ALL SELECT 'site', 'not_null:site', COUNT(*) FILTER (WHERE site IS NULL) FROM site
UNION ALL SELECT 'amount', 'not_null:waybill', COUNT(*) FILTER (WHERE waybill IS NULL) FROM amount
UNION ALL SELECT 'site', 'unique:site', COUNT(*) - COUNT(DISTINCT site) - CASE WHEN COUNT(*) FILTER (WHERE site IS NULL) > 0 THEN 1 ELSE 0 END FROM site
UNION ALL SELECT 'amount', 'unique:waybill', COUNT(*) - COUNT(DISTINCT waybill) - CASE WHEN COUNT(*) FILTER (WHERE waybill IS NULL) > 0 THEN 1 ELSE 0 END FROM amount
UNION ALL SELECT 'sender', 'orphan:waybill', COUNT(*) FILTER (WHERE waybill NOT IN (SELECT waybill FROM arrived) OR waybill IS NULL) FROM sender
UNION ALL SELECT 'return_scans', 'orphan:waybill', COUNT(*) FILTER (WHERE waybill NOT IN (SELECT waybill FROM arrived) OR waybill IS NULL) FROM return_scans
UNION ALL SELECT 'signed_scans', 'orphan:waybill', COUNT(*) FILTER (WHERE waybill NOT IN (SELECT waybill FROM arrived) OR waybill IS NULL) FROM signed_scans
UNION ALL SELECT 'issue_parcel', 'orphan:waybill', COUNT(*) FILTER (WHERE waybill NOT IN (SELECT waybill FROM arrived) OR waybill IS NULL) FROM issue_parcel
UNION ALL SELECT 'delivery', 'orphan:waybill', COUNT(*) FILTER (WHERE waybill NOT IN (SELECT waybill FROM arrived) OR waybill IS NULL) FROM delivery
