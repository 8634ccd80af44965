-- Rows in, distinct rows out and rows dropped per scan table.
SELECT 'arrival' AS table_name, (SELECT COUNT(*) FROM arrival) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM arrival)) AS rows_out,
       (SELECT COUNT(*) FROM arrival) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM arrival)) AS dropped
UNION ALL SELECT 'sender', (SELECT COUNT(*) FROM sender), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sender)),
       (SELECT COUNT(*) FROM sender) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sender))
UNION ALL SELECT 'return_scans', (SELECT COUNT(*) FROM return_scans), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM return_scans)),
       (SELECT COUNT(*) FROM return_scans) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM return_scans))
UNION ALL SELECT 'signed_scans', (SELECT COUNT(*) FROM signed_scans), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM signed_scans)),
       (SELECT COUNT(*) FROM signed_scans) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM signed_scans))
UNION ALL SELECT 'issue_parcel', (SELECT COUNT(*) FROM issue_parcel), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM issue_parcel)),
       (SELECT COUNT(*) FROM issue_parcel) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM issue_parcel))
UNION ALL SELECT 'delivery', (SELECT COUNT(*) FROM delivery), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery)),
       (SELECT COUNT(*) FROM delivery) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery))
