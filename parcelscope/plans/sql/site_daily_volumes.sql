-- Raw scan counts per site and day, by scan table.
WITH v AS (
    SELECT site_name AS site, arrival_date AS day, 1 AS a, 0 AS d, 0 AS s, 0 AS r, 0 AS i FROM arrival
    UNION ALL SELECT site, delivery_date, 0, 1, 0, 0, 0 FROM delivery
    UNION ALL SELECT site, scan_date, 0, 0, 1, 0, 0 FROM signed_scans
    UNION ALL SELECT site, return_date, 0, 0, 0, 1, 0 FROM return_scans
    UNION ALL SELECT site, scan_date, 0, 0, 0, 0, 1 FROM issue_parcel
)
SELECT site, day, CAST(SUM(a) AS BIGINT) AS arrivals, CAST(SUM(d) AS BIGINT) AS attempts,
       CAST(SUM(s) AS BIGINT) AS signatures, CAST(SUM(r) AS BIGINT) AS returns, CAST(SUM(i) AS BIGINT) AS issues
FROM v GROUP BY 1, 2
