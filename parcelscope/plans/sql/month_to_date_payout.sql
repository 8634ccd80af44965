-- Daily payable per site with its running month-to-date total.
-- uses: bonus_ledger
WITH daily AS (
    SELECT site, kpi_date AS day, CAST(SUM(coalesce(payable, 0)) AS BIGINT) AS day_payable
    FROM bonus_ledger GROUP BY 1, 2
)
SELECT d.site, d.day, d.day_payable,
       CAST((SELECT SUM(e.day_payable) FROM daily e
             WHERE e.site = d.site AND e.day <= d.day
               AND date_trunc('month', e.day) = date_trunc('month', d.day)) AS BIGINT) AS mtd_payable
FROM daily d
