-- Share of arriving parcels mis-sorted at the site, exact and lenient label.
WITH arr AS (SELECT DISTINCT site_name AS site, arrival_date AS day, waybill FROM arrival),
exact AS (SELECT DISTINCT waybill, site FROM issue_parcel WHERE type = 'Wrong Sorting'),
loose AS (SELECT DISTINCT waybill, site FROM issue_parcel WHERE lower(trim(type)) = 'wrong sorting')
SELECT a.site, a.day, CAST(COUNT(*) AS BIGINT) AS arrivals,
       CAST(COUNT(e.waybill) AS BIGINT) AS missorted,
       CAST(COUNT(l.waybill) AS BIGINT) AS missorted_any_case,
       CAST(COUNT(e.waybill) AS DOUBLE) / COUNT(*) AS rate
FROM arr a
LEFT JOIN exact e ON e.waybill = a.waybill AND e.site = a.site
LEFT JOIN loose l ON l.waybill = a.waybill AND l.site = a.site
GROUP BY 1, 2
