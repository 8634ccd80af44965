-- Site names used in scans that match no site record, with a trimmed, case-blind match.
WITH used AS (
    SELECT 'arrival' AS table_name, 'site_name' AS column_name, site_name AS site_value FROM arrival
    UNION ALL SELECT 'delivery', 'site', site FROM delivery
    UNION ALL SELECT 'signed_scans', 'site', site FROM signed_scans
    UNION ALL SELECT 'return_scans', 'site', site FROM return_scans
    UNION ALL SELECT 'return_scans', 'pickup_site', pickup_site FROM return_scans
    UNION ALL SELECT 'issue_parcel', 'site', site FROM issue_parcel
)
SELECT u.table_name, u.column_name, u.site_value, CAST(COUNT(*) AS BIGINT) AS rows,
       (SELECT MIN(s.site) FROM site s WHERE lower(trim(s.site)) = lower(trim(u.site_value))) AS close_match
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM site s WHERE s.site = u.site_value)
GROUP BY 1, 2, 3
