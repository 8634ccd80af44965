-- Pay per site and arrival KPI today, and if every visit of a parcel to a site counted once
-- with only its own signatures and returns.
-- uses: sasc_bonus, vendor_return_bonus
WITH visit AS (
    SELECT waybill, site_name, arrival_date, MAX(CASE WHEN cod > 0 THEN 1 ELSE 0 END) AS is_cod
    FROM arrival GROUP BY 1, 2, 3
), scan AS (
    SELECT 'signed' AS kind, waybill, site, scan_date AS day, signed_time, NULL AS pickup_site FROM signed_scans
    UNION ALL
    SELECT 'returned', waybill, site, return_date, NULL, pickup_site FROM return_scans
), own AS (
    SELECT scan.*, COALESCE(
        (SELECT MAX(arrival_date) FROM visit v WHERE v.waybill = scan.waybill AND v.site_name = scan.site AND v.arrival_date <= scan.day),
        (SELECT MIN(arrival_date) FROM visit v WHERE v.waybill = scan.waybill AND v.site_name = scan.site)) AS visited
    FROM scan
), scored AS (
    SELECT v.waybill, v.site_name, v.arrival_date, v.is_cod, s.signed_time,
           CASE
               WHEN st.type = 'D2' AND dayofweek(v.arrival_date) <> 6 AND date_diff('day', v.arrival_date, s.day) <= 1 THEN 1
               WHEN st.site = 'D2' AND dayofweek(v.arrival_date) = 6 AND date_diff('day', v.arrival_date, s.day) <= 2 THEN 1
               WHEN st.site <> 'D2' AND s.day = v.arrival_date THEN 1
               ELSE 0 END AS sasc,
           CASE WHEN s.signed_time IS NULL AND date_diff('day', v.arrival_date, r.day) <= 7 THEN 1 ELSE 0 END AS ontime,
           CASE WHEN se.sender IN ('OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT') THEN 1 ELSE 0 END AS exempt,
           CASE WHEN v.site_name = r.pickup_site THEN 1 ELSE 0 END AS at_pickup,
           CASE WHEN EXISTS (SELECT 1 FROM issue_parcel i WHERE i.waybill = v.waybill AND i.site = v.site_name
                             AND i.type = 'Wrong Sorting') THEN 1 ELSE 0 END AS missorted
    FROM visit v
    LEFT JOIN own s ON s.kind = 'signed' AND s.waybill = v.waybill AND s.site = v.site_name AND s.visited = v.arrival_date
    LEFT JOIN own r ON r.kind = 'returned' AND r.waybill = v.waybill AND r.site = v.site_name AND r.visited = v.arrival_date
    LEFT JOIN site st ON st.site = v.site_name
    LEFT JOIN sender se ON se.waybill = v.waybill
), merged AS (
    SELECT waybill, site_name AS site, arrival_date, MAX(is_cod) AS is_cod, MAX(signed_time) AS signed_time, MAX(sasc) AS sasc,
           MAX(ontime) AS ontime, MAX(exempt) AS exempt, MAX(at_pickup) AS at_pickup, MAX(missorted) AS missorted
    FROM scored WHERE NOT (waybill LIKE '%E' OR waybill LIKE '%ES')
    GROUP BY 1, 2, 3
), counts AS (
    SELECT 'SASC KPI' AS kpi, site, arrival_date, 50 AS target_pct, SUM(sasc) AS hits, COUNT(*) AS total, SUM(sasc * (1 - is_cod)) AS volume
    FROM merged WHERE missorted = 0 AND at_pickup = 0 GROUP BY 2, 3
    UNION ALL
    SELECT 'Vendor return KPI', site, arrival_date, 95, SUM(ontime), COUNT(*), SUM(ontime * (1 - is_cod))
    FROM merged WHERE exempt = 0 AND signed_time IS NULL GROUP BY 2, 3
), paid AS (
    SELECT site, kpi, 0 AS now, CASE WHEN 200 * hits >= (2 * target_pct - 1) * total THEN 50 * volume ELSE 0 END AS visit FROM counts
    UNION ALL SELECT site, kpi, COALESCE(payable, 0), 0 FROM sasc_bonus
    UNION ALL SELECT site, kpi, COALESCE(payable, 0), 0 FROM vendor_return_bonus
)
SELECT site, kpi, CAST(SUM(now) AS BIGINT) AS current_payable, CAST(SUM(visit) AS BIGINT) AS visit_payable,
       CAST(SUM(visit) - SUM(now) AS BIGINT) AS difference
FROM paid GROUP BY site, kpi
