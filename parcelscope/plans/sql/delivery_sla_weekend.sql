-- SASC ledger rows with Saturday arrivals at type-D2 sites due on Monday.
-- uses: arrival_matches
WITH scored AS (
    SELECT site_name, arrival_date,
           CASE WHEN cod > 0 THEN 'COD' ELSE 'Prepaid' END AS parcel_type,
           CASE
               WHEN site_type = 'D2' AND dayofweek(arrival_date) <> 6
                    AND date_diff('day', arrival_date, signed_date) <= 1 THEN 1
               WHEN site_type = 'D2' AND dayofweek(arrival_date) = 6
                    AND date_diff('day', arrival_date, signed_date) <= 2 THEN 1
               WHEN site_key IS NOT NULL AND coalesce(site_type, '') <> 'D2' AND signed_date = arrival_date THEN 1
               ELSE 0 END AS sasc
    FROM arrival_matches
    WHERE coalesce(issue_type, '') <> 'Wrong Sorting'
      AND NOT (waybill LIKE '%E' OR waybill LIKE '%ES')
      AND NOT coalesce(site_name = pickup_site, false)
), counts AS (
    SELECT site_name AS site, arrival_date AS kpi_date, SUM(sasc) AS hits, COUNT(*) AS total,
           SUM(CASE WHEN parcel_type = 'Prepaid' AND sasc = 1 THEN 1 ELSE 0 END) AS vol
    FROM scored GROUP BY 1, 2
)
SELECT 'SASC KPI' AS kpi, site, kpi_date, CAST(vol AS BIGINT) AS bonus_volume,
       CAST((20000 * hits + total) // (2 * total) AS DOUBLE) / 10000 AS rate,
       CAST(CASE WHEN 200 * hits >= 99 * total THEN 50 * vol ELSE 0 END AS BIGINT) AS payable
FROM counts
