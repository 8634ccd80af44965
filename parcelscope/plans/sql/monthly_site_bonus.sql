-- Total payable per site and calendar month.
-- uses: bonus_ledger
SELECT CAST(date_trunc('month', kpi_date) AS DATE) AS month, site,
       CAST(SUM(coalesce(payable, 0)) AS BIGINT) AS payable
FROM bonus_ledger GROUP BY 1, 2
