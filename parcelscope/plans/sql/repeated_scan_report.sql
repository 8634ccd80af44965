-- Rows, exact repeats, distinct join keys and repeated join keys per scan table.
SELECT 'arrival' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM arrival)) AS BIGINT) AS exact_repeats,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT waybill, site_name FROM arrival)) AS BIGINT) AS keys,
       CAST((SELECT COUNT(*) FROM (SELECT 1 FROM arrival GROUP BY waybill, site_name HAVING COUNT(*) > 1)) AS BIGINT)
           AS repeated_keys
FROM arrival
UNION ALL
SELECT 'sender', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sender)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT waybill FROM sender)),
       (SELECT COUNT(*) FROM (SELECT 1 FROM sender GROUP BY waybill HAVING COUNT(*) > 1))
FROM sender
UNION ALL
SELECT 'return_scans', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM return_scans)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT waybill, site FROM return_scans)),
       (SELECT COUNT(*) FROM (SELECT 1 FROM return_scans GROUP BY waybill, site HAVING COUNT(*) > 1))
FROM return_scans
UNION ALL
SELECT 'signed_scans', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM signed_scans)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT waybill, site FROM signed_scans)),
       (SELECT COUNT(*) FROM (SELECT 1 FROM signed_scans GROUP BY waybill, site HAVING COUNT(*) > 1))
FROM signed_scans
UNION ALL
SELECT 'issue_parcel', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM issue_parcel)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT waybill, site, scan_date FROM issue_parcel)),
       (SELECT COUNT(*) FROM (SELECT 1 FROM issue_parcel GROUP BY waybill, site, scan_date HAVING COUNT(*) > 1))
FROM issue_parcel
UNION ALL
SELECT 'delivery', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT waybill, site, delivery_date FROM delivery)),
       (SELECT COUNT(*) FROM (SELECT 1 FROM delivery GROUP BY waybill, site, delivery_date HAVING COUNT(*) > 1))
FROM delivery
