-- One line per arrived parcel summarising its scans.
SELECT a.waybill, a.first_arrival_date, a.arrival_sites,
       CAST(coalesce(d.n, 0) AS BIGINT) AS attempts,
       s.first_signed_date, r.first_return_date,
       CAST(coalesce(i.n, 0) AS BIGINT) AS issue_days,
       CASE WHEN s.first_signed_date IS NOT NULL THEN 'signed'
            WHEN r.first_return_date IS NOT NULL THEN 'returned' ELSE 'open' END AS final_state
FROM (SELECT waybill, MIN(arrival_date) AS first_arrival_date, CAST(COUNT(DISTINCT site_name) AS BIGINT) AS arrival_sites
      FROM arrival GROUP BY 1) a
LEFT JOIN (SELECT waybill, COUNT(*) AS n FROM (SELECT DISTINCT waybill, site, delivery_date FROM delivery) GROUP BY 1) d
       ON d.waybill = a.waybill
LEFT JOIN (SELECT waybill, MIN(scan_date) AS first_signed_date FROM signed_scans GROUP BY 1) s ON s.waybill = a.waybill
LEFT JOIN (SELECT waybill, MIN(return_date) AS first_return_date FROM return_scans GROUP BY 1) r ON r.waybill = a.waybill
LEFT JOIN (SELECT waybill, COUNT(*) AS n FROM (SELECT DISTINCT waybill, site, scan_date FROM issue_parcel) GROUP BY 1) i
       ON i.waybill = a.waybill
