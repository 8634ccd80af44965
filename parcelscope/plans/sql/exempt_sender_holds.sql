-- Exempt senders' parcels held more than 30 days on 2023-07-31 without signature or return.
WITH ex AS (
    SELECT waybill, MIN(sender) AS sender FROM sender
    WHERE sender IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT') GROUP BY 1
), fa AS (
    SELECT waybill, MIN(arrival_date) AS first_arrival_date FROM arrival
    WHERE arrival_date <= DATE '2023-07-31' GROUP BY 1
)
SELECT ex.waybill, ex.sender, fa.first_arrival_date,
       CAST(date_diff('day', fa.first_arrival_date, DATE '2023-07-31') AS INTEGER) AS days_held
FROM ex JOIN fa ON fa.waybill = ex.waybill
WHERE date_diff('day', fa.first_arrival_date, DATE '2023-07-31') > 30
  AND NOT EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = ex.waybill AND s.scan_date <= DATE '2023-07-31')
  AND NOT EXISTS (SELECT 1 FROM return_scans r WHERE r.waybill = ex.waybill AND r.return_date <= DATE '2023-07-31')
