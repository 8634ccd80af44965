-- Five KPI rates side by side per site and day, with the day's total pay.
-- uses: bonus_ledger
SELECT site, kpi_date AS day,
       MAX(CASE WHEN kpi = 'SASC KPI' THEN rate END) AS sasc_rate,
       MAX(CASE WHEN kpi = 'Vendor return KPI' THEN rate END) AS return_rate,
       MAX(CASE WHEN kpi = 'COD' THEN rate END) AS cod_rate,
       MAX(CASE WHEN kpi = 'Prepaid' THEN rate END) AS prepaid_rate,
       MAX(CASE WHEN kpi = 'Open Runsheet' THEN rate END) AS runsheet_rate,
       CAST(SUM(coalesce(payable, 0)) AS BIGINT) AS total_payable
FROM bonus_ledger GROUP BY 1, 2
