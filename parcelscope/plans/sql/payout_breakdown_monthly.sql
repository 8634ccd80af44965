-- Monthly pay per site, split by KPI.
-- uses: bonus_ledger
SELECT CAST(date_trunc('month', kpi_date) AS DATE) AS month, site,
       CAST(SUM(CASE WHEN kpi = 'SASC KPI' THEN coalesce(payable, 0) ELSE 0 END) AS BIGINT) AS sasc_pay,
       CAST(SUM(CASE WHEN kpi = 'Vendor return KPI' THEN coalesce(payable, 0) ELSE 0 END) AS BIGINT) AS return_pay,
       CAST(SUM(CASE WHEN kpi = 'COD' THEN coalesce(payable, 0) ELSE 0 END) AS BIGINT) AS cod_pay,
       CAST(SUM(CASE WHEN kpi = 'Prepaid' THEN coalesce(payable, 0) ELSE 0 END) AS BIGINT) AS prepaid_pay,
       CAST(SUM(CASE WHEN kpi = 'Open Runsheet' THEN coalesce(payable, 0) ELSE 0 END) AS BIGINT) AS runsheet_pay,
       CAST(SUM(coalesce(payable, 0)) AS BIGINT) AS total_pay
FROM bonus_ledger GROUP BY 1, 2
