-- Collected COD attempts and cash due per site and day.
WITH att AS (
    SELECT DISTINCT d.waybill, d.site, d.delivery_date FROM delivery d
    WHERE EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = d.waybill AND s.site = d.site
                  AND s.scan_date = d.delivery_date)
)
SELECT att.site, att.delivery_date AS day, CAST(COUNT(*) AS BIGINT) AS cod_parcels,
       CAST(SUM(am.cod) AS DOUBLE) AS cod_amount
FROM att JOIN amount am ON am.waybill = att.waybill
WHERE am.cod > 0
GROUP BY 1, 2
