-- Every input row is written (distinct waybills for amount) or quarantined for a broken rule.
SELECT 'arrival' AS table_name,
       CAST(COUNT(*) FILTER (WHERE waybill IS NOT NULL AND site_name IS NOT NULL AND arrival_date IS NOT NULL
                             AND cod IS NOT NULL AND arrival_time IS NOT NULL) AS BIGINT) AS rows_written,
       CAST(COUNT(*) FILTER (WHERE waybill IS NULL OR site_name IS NULL OR arrival_date IS NULL
                             OR cod IS NULL OR arrival_time IS NULL) AS BIGINT) AS rows_quarantined
FROM arrival
UNION ALL
SELECT 'sender', COUNT(*) FILTER (WHERE waybill IS NOT NULL AND sender IS NOT NULL),
       COUNT(*) FILTER (WHERE waybill IS NULL OR sender IS NULL) FROM sender
UNION ALL
SELECT 'return_scans',
       COUNT(*) FILTER (WHERE waybill IS NOT NULL AND site IS NOT NULL AND return_time IS NOT NULL
                        AND return_date IS NOT NULL AND pickup_site IS NOT NULL),
       COUNT(*) FILTER (WHERE waybill IS NULL OR site IS NULL OR return_time IS NULL
                        OR return_date IS NULL OR pickup_site IS NULL) FROM return_scans
UNION ALL
SELECT 'signed_scans',
       COUNT(*) FILTER (WHERE waybill IS NOT NULL AND site IS NOT NULL AND signed_time IS NOT NULL AND scan_date IS NOT NULL),
       COUNT(*) FILTER (WHERE waybill IS NULL OR site IS NULL OR signed_time IS NULL OR scan_date IS NULL) FROM signed_scans
UNION ALL
SELECT 'issue_parcel',
       COUNT(*) FILTER (WHERE waybill IS NOT NULL AND site IS NOT NULL AND type IS NOT NULL AND scan_date IS NOT NULL),
       COUNT(*) FILTER (WHERE waybill IS NULL OR site IS NULL OR type IS NULL OR scan_date IS NULL) FROM issue_parcel
UNION ALL
SELECT 'delivery',
       COUNT(*) FILTER (WHERE waybill IS NOT NULL AND site IS NOT NULL AND delivery_date IS NOT NULL AND delivery_time IS NOT NULL),
       COUNT(*) FILTER (WHERE waybill IS NULL OR site IS NULL OR delivery_date IS NULL OR delivery_time IS NULL) FROM delivery
UNION ALL
SELECT 'amount', COUNT(DISTINCT waybill), COUNT(*) FILTER (WHERE waybill IS NULL) FROM amount
