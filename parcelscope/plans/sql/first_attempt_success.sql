-- Parcels signed for on their first attempt, per site and first-attempt day.
WITH firsts AS (
    SELECT waybill, site, MIN(delivery_date) AS day FROM delivery GROUP BY 1, 2
)
SELECT f.site, f.day, CAST(COUNT(*) AS BIGINT) AS parcels,
       CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = f.waybill AND s.site = f.site
                                  AND s.scan_date = f.day) THEN 1 ELSE 0 END) AS BIGINT) AS signed_first,
       CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = f.waybill AND s.site = f.site
                                  AND s.scan_date = f.day) THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS rate
FROM firsts f GROUP BY 1, 2
