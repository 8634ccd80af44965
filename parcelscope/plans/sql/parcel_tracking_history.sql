-- Every distinct scan of every parcel in order, with the hours since the timed scan before it.
WITH scans AS (
  SELECT waybill, 1 AS rank, 'arrival' AS event, site_name AS site, arrival_date AS event_date, arrival_time AS event_time, NULL AS detail FROM arrival
  UNION SELECT waybill, 2, 'attempt', site, delivery_date, delivery_time, NULL FROM delivery
  UNION SELECT waybill, 3, 'issue', site, scan_date, NULL, type FROM issue_parcel
  UNION SELECT waybill, 4, 'signed', site, scan_date, signed_time, NULL FROM signed_scans
  UNION SELECT waybill, 5, 'returned', site, return_date, return_time, NULL FROM return_scans
), numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY waybill ORDER BY event_date NULLS LAST, event_time NULLS LAST, rank,
         site NULLS LAST, detail NULLS LAST) AS INTEGER) AS event_no
  FROM scans
)
SELECT waybill, event_no, event, site, event_date, event_time, detail,
       date_diff('microsecond', last_value(event_time IGNORE NULLS) OVER (PARTITION BY waybill ORDER BY event_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), event_time) / 3.6e9 AS hours_since_previous
FROM numbered
