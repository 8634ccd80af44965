-- One exception scan per parcel, site and day.
SELECT DISTINCT waybill, site, scan_date FROM issue_parcel
