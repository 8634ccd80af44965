-- Every site at most two edits from a scan's site name that matches no site, letter case and spacing aside.
WITH used AS (
    SELECT site_name AS site_value FROM arrival
    UNION ALL SELECT site FROM delivery
    UNION ALL SELECT site FROM signed_scans
    UNION ALL SELECT site FROM return_scans
    UNION ALL SELECT pickup_site FROM return_scans
    UNION ALL SELECT site FROM issue_parcel
), unknown AS (
    SELECT site_value, COUNT(*) AS rows FROM used WHERE site_value NOT IN (SELECT site FROM site) GROUP BY 1
)
SELECT site_value, site AS candidate, CAST(edits AS INTEGER) AS edits, CAST(rows AS BIGINT) AS rows
FROM (SELECT *, levenshtein(lower(trim(regexp_replace(site_value, '\s+', ' ', 'g'))), lower(trim(regexp_replace(site, '\s+', ' ', 'g')))) AS edits
      FROM unknown, site)
WHERE edits <= 2
