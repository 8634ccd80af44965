-- The daily ledger with one signature, return and sender row per join key:
-- earliest signature (then least day), earliest return (then least pickup site,
-- then least return day) and least sender name.
-- uses: kpi_targets
WITH sig1 AS (
    SELECT waybill, site, signed_time, scan_date FROM (
        SELECT *, row_number() OVER (PARTITION BY waybill, site ORDER BY signed_time, scan_date) AS k
        FROM signed_scans) WHERE k = 1
), sig_day AS (
    SELECT DISTINCT waybill, site, scan_date FROM signed_scans
), ret1 AS (
    SELECT waybill, site, return_date, pickup_site FROM (
        SELECT *, row_number() OVER (PARTITION BY waybill, site
                                     ORDER BY return_time, pickup_site, return_date) AS k
        FROM return_scans) WHERE k = 1
), snd1 AS (
    SELECT waybill, MIN(sender) AS sender FROM sender GROUP BY waybill
), af AS (
    SELECT a.site_name, a.arrival_date,
           CASE WHEN a.cod > 0 THEN 'COD' ELSE 'Prepaid' END AS parcel_type,
           CASE WHEN w.waybill IS NOT NULL THEN 1 ELSE 0 END AS wrong_sorting_flag,
           CASE
               WHEN st.type = 'D2' AND dayofweek(a.arrival_date) <> 6
                    AND date_diff('day', a.arrival_date, s.scan_date) <= 1 THEN 1
               WHEN st.site = 'D2' AND dayofweek(a.arrival_date) = 6
                    AND date_diff('day', a.arrival_date, s.scan_date) <= 2 THEN 1
               WHEN st.site <> 'D2' AND s.scan_date = a.arrival_date THEN 1
               ELSE 0 END AS sasc,
           CASE WHEN s.signed_time IS NULL AND date_diff('day', a.arrival_date, r.return_date) <= 7
                THEN 1 ELSE 0 END AS ontime_return,
           CASE WHEN se.sender IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT') THEN 1 ELSE 0 END
               AS sender_flag,
           CASE WHEN a.waybill LIKE '%E' OR a.waybill LIKE '%ES' THEN 'ECONOMY' ELSE 'STANDARD' END AS shipment_type,
           s.signed_time,
           CASE WHEN a.site_name = r.pickup_site THEN 1 ELSE 0 END AS pickupsite_flag
    FROM arrival a
    LEFT JOIN sig1 s ON s.waybill = a.waybill AND s.site = a.site_name
    LEFT JOIN (SELECT DISTINCT waybill, site FROM issue_parcel WHERE type = 'Wrong Sorting') w
           ON w.waybill = a.waybill AND w.site = a.site_name
    LEFT JOIN site st ON st.site = a.site_name
    LEFT JOIN ret1 r ON r.waybill = a.waybill AND r.site = a.site_name
    LEFT JOIN snd1 se ON se.waybill = a.waybill
), df AS (
    SELECT d.site, d.delivery_date,
           CASE WHEN s.scan_date IS NOT NULL THEN 1 ELSE 0 END AS cr,
           CASE WHEN s.scan_date IS NOT NULL OR i.scan_date IS NOT NULL THEN 1 ELSE 0 END AS runsheet_closed,
           CASE WHEN am.cod <= 0 THEN 'Prepaid' ELSE 'COD' END AS parcel_type,
           CASE WHEN d.waybill LIKE '%E' OR d.waybill LIKE '%ES' THEN 'ECONOMY' ELSE 'STANDARD' END AS shipment_type
    FROM delivery d
    LEFT JOIN (SELECT DISTINCT waybill, site, scan_date FROM issue_parcel) i
           ON i.waybill = d.waybill AND i.site = d.site AND i.scan_date = d.delivery_date
    LEFT JOIN sig_day s ON s.waybill = d.waybill AND s.site = d.site AND s.scan_date = d.delivery_date
    LEFT JOIN amount am ON am.waybill = d.waybill
), counts AS (
    SELECT 'SASC KPI' AS kpi, site_name AS site, arrival_date AS kpi_date, SUM(sasc) AS hits, COUNT(*) AS total,
           SUM(CASE WHEN parcel_type = 'Prepaid' AND sasc = 1 THEN 1 ELSE 0 END) AS bonus_volume
    FROM af WHERE wrong_sorting_flag <> 1 AND shipment_type = 'STANDARD' AND pickupsite_flag <> 1
    GROUP BY 2, 3
    UNION ALL
    SELECT 'Vendor return KPI', site_name, arrival_date, SUM(ontime_return), COUNT(*),
           SUM(CASE WHEN parcel_type = 'Prepaid' AND ontime_return = 1 THEN 1 ELSE 0 END)
    FROM af WHERE shipment_type = 'STANDARD' AND sender_flag <> 1 AND signed_time IS NULL
    GROUP BY 2, 3
    UNION ALL
    SELECT parcel_type, site, delivery_date, SUM(cr), COUNT(*), SUM(cr)
    FROM df WHERE shipment_type = 'STANDARD' GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'Open Runsheet', site, delivery_date, SUM(runsheet_closed), COUNT(*),
           SUM(CASE WHEN parcel_type = 'Prepaid' AND shipment_type = 'STANDARD' THEN cr END)
    FROM df GROUP BY 2, 3
)
SELECT c.kpi, c.site, c.kpi_date, CAST(c.bonus_volume AS BIGINT) AS bonus_volume,
       CAST((20000 * c.hits + c.total) // (2 * c.total) AS DOUBLE) / 10000 AS rate,
       CAST(CASE WHEN 200 * c.hits >= (2 * t.target_pct - 1) * c.total
                 THEN c.bonus_volume * t.unit_pay ELSE 0 END AS BIGINT) AS payable
FROM counts c JOIN kpi_targets t ON t.kpi = c.kpi
