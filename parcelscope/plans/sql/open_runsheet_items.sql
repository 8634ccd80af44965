-- Delivery attempts with no same-day signature or issue scan at that site.
SELECT d.waybill, d.site, d.delivery_date, d.delivery_time
FROM delivery d
WHERE NOT EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = d.waybill AND s.site = d.site
                  AND s.scan_date = d.delivery_date)
  AND NOT EXISTS (SELECT 1 FROM issue_parcel i WHERE i.waybill = d.waybill AND i.site = d.site
                  AND i.scan_date = d.delivery_date)
