-- Scans whose timing or place contradicts the parcel's arrival.
SELECT DISTINCT * FROM (
    SELECT 'signed_before_arrival' AS kind, s.waybill, s.site, s.scan_date
    FROM signed_scans s
    WHERE EXISTS (SELECT 1 FROM arrival a WHERE a.waybill = s.waybill AND a.site_name = s.site
                  AND a.arrival_date > s.scan_date)
    UNION ALL
    SELECT 'signed_at_other_site', s.waybill, s.site, s.scan_date
    FROM signed_scans s
    WHERE EXISTS (SELECT 1 FROM arrival a WHERE a.waybill = s.waybill)
      AND NOT EXISTS (SELECT 1 FROM arrival a WHERE a.waybill = s.waybill AND a.site_name = s.site)
    UNION ALL
    SELECT 'return_before_arrival', r.waybill, r.site, r.return_date
    FROM return_scans r
    WHERE EXISTS (SELECT 1 FROM arrival a WHERE a.waybill = r.waybill AND a.site_name = r.site
                  AND a.arrival_date > r.return_date)
    UNION ALL
    SELECT 'returned_after_signature', r.waybill, r.site, r.return_date
    FROM return_scans r
    WHERE EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = r.waybill AND s.site = r.site
                  AND s.scan_date <= r.return_date)
    UNION ALL
    SELECT 'attempt_without_arrival', d.waybill, d.site, d.delivery_date
    FROM delivery d
    WHERE NOT EXISTS (SELECT 1 FROM arrival a WHERE a.waybill = d.waybill)
)
