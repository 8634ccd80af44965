-- Monthly parcels, signatures and returns per sender, by month of first arrival.
WITH p AS (
    SELECT waybill, MIN(arrival_date) AS first_arrival FROM arrival GROUP BY 1
), f AS (
    SELECT sp.sender, p.waybill, p.first_arrival,
           EXISTS (SELECT 1 FROM signed_scans s WHERE s.waybill = p.waybill) AS signed,
           EXISTS (SELECT 1 FROM return_scans r WHERE r.waybill = p.waybill) AS returned
    FROM (SELECT DISTINCT sender, waybill FROM sender) sp JOIN p ON p.waybill = sp.waybill
)
SELECT sender, CAST(date_trunc('month', first_arrival) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS parcels,
       CAST(SUM(CASE WHEN signed THEN 1 ELSE 0 END) AS BIGINT) AS signed,
       CAST(SUM(CASE WHEN returned AND NOT signed THEN 1 ELSE 0 END) AS BIGINT) AS returned,
       CAST(SUM(CASE WHEN signed THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS signed_rate
FROM f GROUP BY 1, 2
