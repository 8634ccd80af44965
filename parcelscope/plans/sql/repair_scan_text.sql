-- Scan values that equal a known value but for letter case and white space.
WITH seen AS (
  SELECT 'arrival' AS table_name, 'site_name' AS column_name, 'site' AS kind, site_name AS raw_value FROM arrival
  UNION ALL SELECT 'sender' AS table_name, 'waybill' AS column_name, 'waybill' AS kind, waybill AS raw_value FROM sender
  UNION ALL SELECT 'sender' AS table_name, 'sender' AS column_name, 'sender' AS kind, sender AS raw_value FROM sender
  UNION ALL SELECT 'return_scans' AS table_name, 'waybill' AS column_name, 'waybill' AS kind, waybill AS raw_value FROM return_scans
  UNION ALL SELECT 'return_scans' AS table_name, 'site' AS column_name, 'site' AS kind, site AS raw_value FROM return_scans
  UNION ALL SELECT 'return_scans' AS table_name, 'pickup_site' AS column_name, 'site' AS kind, pickup_site AS raw_value FROM return_scans
  UNION ALL SELECT 'signed_scans' AS table_name, 'waybill' AS column_name, 'waybill' AS kind, waybill AS raw_value FROM signed_scans
  UNION ALL SELECT 'signed_scans' AS table_name, 'site' AS column_name, 'site' AS kind, site AS raw_value FROM signed_scans
  UNION ALL SELECT 'issue_parcel' AS table_name, 'waybill' AS column_name, 'waybill' AS kind, waybill AS raw_value FROM issue_parcel
  UNION ALL SELECT 'issue_parcel' AS table_name, 'site' AS column_name, 'site' AS kind, site AS raw_value FROM issue_parcel
  UNION ALL SELECT 'issue_parcel' AS table_name, 'type' AS column_name, 'type' AS kind, type AS raw_value FROM issue_parcel
  UNION ALL SELECT 'delivery' AS table_name, 'waybill' AS column_name, 'waybill' AS kind, waybill AS raw_value FROM delivery
  UNION ALL SELECT 'delivery' AS table_name, 'site' AS column_name, 'site' AS kind, site AS raw_value FROM delivery
), known AS (
  SELECT DISTINCT 'waybill' AS kind, waybill AS known FROM arrival
  UNION ALL SELECT DISTINCT 'site', site FROM site
  UNION ALL SELECT 'sender', unnest(['OPAY', 'FAIRMONEY', 'KUDA', 'CARBON', 'OPAY AGENT'])
  UNION ALL SELECT 'type', 'Wrong Sorting'
), alike AS (
  SELECT kind, lower(trim(regexp_replace(known, '[ \t\r\n]+', ' ', 'g'))) AS plain, COUNT(*) AS n, MIN(known) AS known
  FROM known WHERE known IS NOT NULL GROUP BY 1, 2
)
SELECT s.table_name, s.column_name, s.raw_value, CASE WHEN a.n = 1 THEN a.known END AS repaired_value, COUNT(*) AS "rows"
FROM seen s JOIN alike a ON a.kind = s.kind AND a.plain = lower(trim(regexp_replace(s.raw_value, '[ \t\r\n]+', ' ', 'g')))
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = s.kind AND k.known = s.raw_value)
GROUP BY ALL
