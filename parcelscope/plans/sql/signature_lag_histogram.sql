-- Distinct arrivals per site, month and bucket of days to first signature at the site.
WITH arr AS (SELECT DISTINCT waybill, site_name, arrival_date FROM arrival),
lagged AS (
    SELECT a.site_name, a.arrival_date,
           date_diff('day', a.arrival_date, (SELECT MIN(s.scan_date) FROM signed_scans s
                                              WHERE s.waybill = a.waybill AND s.site = a.site_name)) AS lag
    FROM arr a
)
SELECT site_name AS site, CAST(date_trunc('month', arrival_date) AS DATE) AS month,
       CASE WHEN lag IS NULL THEN 'unsigned' WHEN lag < 0 THEN 'before' WHEN lag <= 3 THEN CAST(lag AS VARCHAR)
            WHEN lag <= 7 THEN '4-7' ELSE '8+' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS arrivals
FROM lagged GROUP BY 1, 2, 3
