-- Parcels lying at each site at the start and end of each day of July 2023, asked day by day.
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2023-06-30', DATE '2023-08-01', INTERVAL 1 DAY)),
gone AS (
  SELECT waybill, MIN(day) AS day
  FROM (SELECT waybill, scan_date AS day FROM signed_scans UNION ALL SELECT waybill, return_date FROM return_scans)
  GROUP BY waybill
), lying AS (
  SELECT d.day, a.waybill, a.site_name AS site
  FROM days d JOIN arrival a ON a.arrival_date <= d.day LEFT JOIN gone g ON g.waybill = a.waybill
  WHERE a.waybill IS NOT NULL AND (g.day IS NULL OR g.day > d.day)
  QUALIFY row_number() OVER (PARTITION BY d.day, a.waybill ORDER BY a.arrival_date DESC, a.arrival_time DESC NULLS LAST,
          a.site_name DESC NULLS LAST) = 1
), pairs AS (
  SELECT site, day, waybill, 1 AS at_end, 0 AS at_start FROM lying
  UNION ALL SELECT site, CAST(day + INTERVAL 1 DAY AS DATE), waybill, 0, 1 FROM lying
), parcels AS (
  SELECT site, day, waybill, MAX(at_end) AS at_end, MAX(at_start) AS at_start FROM pairs GROUP BY ALL
)
SELECT site, day, CAST(SUM(at_start) AS BIGINT) AS opening,
       COUNT(*) FILTER (at_end > at_start) AS received, COUNT(*) FILTER (at_start > at_end) AS released,
       CAST(SUM(at_end) AS BIGINT) AS closing
FROM parcels WHERE day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31' GROUP BY site, day
