-- Distinct mis-sorted waybills per site and scan day.
SELECT site, scan_date, CAST(COUNT(DISTINCT waybill) AS BIGINT) AS missorted_parcels
FROM issue_parcel WHERE type = 'Wrong Sorting'
GROUP BY 1, 2
