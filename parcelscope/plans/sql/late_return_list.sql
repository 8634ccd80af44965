-- Vendor-return-population arrivals with no on-time fact row, and their first return at the site.
-- uses: arrival_matches, arrival_facts
WITH late AS (
    SELECT waybill, site_name AS site, arrival_date
    FROM arrival_facts
    WHERE shipment_type = 'STANDARD' AND sender_flag = 0 AND signed_time IS NULL
    GROUP BY 1, 2, 3
    HAVING MAX(ontime_return) = 0
)
SELECT l.waybill, l.site, l.arrival_date, r.first_return_date,
       CAST(date_diff('day', l.arrival_date, r.first_return_date) AS INTEGER) AS days_to_return
FROM late l
LEFT JOIN (SELECT waybill, site, MIN(return_date) AS first_return_date FROM return_scans GROUP BY 1, 2) r
       ON r.waybill = l.waybill AND r.site = l.site
