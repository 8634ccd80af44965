-- SASC-population arrivals with no on-time fact row, and their first signature day at the site.
-- uses: arrival_matches, arrival_facts
SELECT f.waybill, f.site_name AS site, f.arrival_date,
       (SELECT MIN(s.scan_date) FROM signed_scans s WHERE s.waybill = f.waybill AND s.site = f.site_name)
           AS first_signed_date
FROM arrival_facts f
WHERE f.wrong_sorting_flag = 0 AND f.shipment_type = 'STANDARD' AND f.pickupsite_flag = 0
GROUP BY 1, 2, 3
HAVING MAX(f.sasc) = 0
