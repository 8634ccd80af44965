-- Ledger rows, bonus volume and pay per KPI and day; copies without names must yield the same.
-- uses: bonus_ledger
SELECT kpi, kpi_date, COUNT(*) AS sites, CAST(SUM(COALESCE(bonus_volume, 0)) AS BIGINT) AS bonus_volume,
       CAST(SUM(COALESCE(payable, 0)) AS BIGINT) AS payable
FROM bonus_ledger GROUP BY kpi, kpi_date
