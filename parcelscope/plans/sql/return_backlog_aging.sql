-- Parcels neither signed for nor returned at their site by 2023-07-31, by age.
WITH held AS (
    SELECT waybill, site_name AS site, MIN(arrival_date) AS first_arrival
    FROM arrival WHERE arrival_date <= DATE '2023-07-31' GROUP BY 1, 2
), open_ AS (
    SELECT h.*, date_diff('day', h.first_arrival, DATE '2023-07-31') AS age FROM held h
    WHERE NOT EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = h.waybill AND s.site = h.site
                      AND s.scan_date <= DATE '2023-07-31')
      AND NOT EXISTS (SELECT 1 FROM return_scans r WHERE r.waybill = h.waybill AND r.site = h.site
                      AND r.return_date <= DATE '2023-07-31')
)
SELECT site, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END
           AS bucket,
       CAST(COUNT(*) AS BIGINT) AS parcels
FROM open_ GROUP BY 1, 2
