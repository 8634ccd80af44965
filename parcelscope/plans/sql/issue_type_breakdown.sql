-- Exception scans per site, day and normalised issue label.
SELECT site, scan_date,
       lower(regexp_replace(regexp_replace(type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS issue_type,
       CAST(COUNT(*) AS BIGINT) AS scans, CAST(COUNT(DISTINCT waybill) AS BIGINT) AS parcels
FROM issue_parcel GROUP BY 1, 2, 3
