-- Vendor-return ledger rows with exempt senders kept and given 30 days instead of 7.
-- uses: arrival_matches
WITH scored AS (
    SELECT site_name, arrival_date,
           CASE WHEN cod > 0 THEN 'COD' ELSE 'Prepaid' END AS parcel_type,
           CASE WHEN date_diff('day', arrival_date, return_date)
                     <= CASE WHEN sender IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT') THEN 30 ELSE 7 END
                THEN 1 ELSE 0 END AS ontime
    FROM arrival_matches
    WHERE signed_time IS NULL AND NOT (waybill LIKE '%E' OR waybill LIKE '%ES')
), counts AS (
    SELECT site_name AS site, arrival_date AS kpi_date, SUM(ontime) AS hits, COUNT(*) AS total,
           SUM(CASE WHEN parcel_type = 'Prepaid' AND ontime = 1 THEN 1 ELSE 0 END) AS vol
    FROM scored GROUP BY 1, 2
)
SELECT 'Vendor return KPI' AS kpi, site, kpi_date, CAST(vol AS BIGINT) AS bonus_volume,
       CAST((20000 * hits + total) // (2 * total) AS DOUBLE) / 10000 AS rate,
       CAST(CASE WHEN 200 * hits >= 189 * total THEN 50 * vol ELSE 0 END AS BIGINT) AS payable
FROM counts
