-- Mis-sorted parcels by wrong site and the site where they next arrived.
WITH origin AS (
    SELECT w.waybill, w.site AS from_site, MIN(a.arrival_date) AS d
    FROM (SELECT DISTINCT waybill, site FROM issue_parcel WHERE type = 'Wrong Sorting') w
    JOIN arrival a ON a.waybill = w.waybill AND a.site_name = w.site
    GROUP BY 1, 2
), nxt AS (
    SELECT o.waybill, o.from_site, a.site_name,
           row_number() OVER (PARTITION BY o.waybill, o.from_site
                              ORDER BY a.arrival_date, a.arrival_time, a.site_name) AS k
    FROM origin o JOIN arrival a ON a.waybill = o.waybill AND a.site_name <> o.from_site AND a.arrival_date >= o.d
)
SELECT o.from_site, n.site_name AS to_site, CAST(COUNT(*) AS BIGINT) AS parcels
FROM origin o LEFT JOIN nxt n ON n.waybill = o.waybill AND n.from_site = o.from_site AND n.k = 1
GROUP BY 1, 2
