-- Same-day collection of standard COD attempts by cash band and month.
WITH f AS (
    SELECT d.delivery_date, am.cod,
           CASE WHEN s.scan_date IS NOT NULL THEN 1 ELSE 0 END AS cr
    FROM delivery d
    LEFT JOIN signed_scans s ON s.waybill = d.waybill AND s.site = d.site AND s.scan_date = d.delivery_date
    JOIN amount am ON am.waybill = d.waybill
    WHERE am.cod > 0 AND NOT (d.waybill LIKE '%E' OR d.waybill LIKE '%ES')
)
SELECT CASE WHEN cod < 5000 THEN '<5000' WHEN cod < 20000 THEN '5000-19999'
            WHEN cod < 50000 THEN '20000-49999' ELSE '50000+' END AS band,
       CAST(date_trunc('month', delivery_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS attempts, CAST(SUM(cr) AS BIGINT) AS collected,
       CAST(SUM(cr) AS DOUBLE) / COUNT(*) AS rate
FROM f GROUP BY 1, 2
