-- Ledger rows far from the same KPI and site's rates over the previous 28 days, decided
-- exactly on rates in ten-thousandths.
-- uses: bonus_ledger
WITH l AS (
    SELECT kpi, site, kpi_date, rate, CAST(round(rate * 10000) AS BIGINT) AS r FROM bonus_ledger
), hist AS (
    SELECT l.kpi, l.site, l.kpi_date, l.rate, l.r, COUNT(h.r) AS n, SUM(h.r) AS s1, SUM(h.r * h.r) AS s2
    FROM l JOIN l h ON h.kpi = l.kpi AND h.site = l.site
     AND h.kpi_date BETWEEN l.kpi_date - INTERVAL 28 DAY AND l.kpi_date - INTERVAL 1 DAY
    GROUP BY 1, 2, 3, 4, 5
)
SELECT kpi, site, kpi_date, rate,
       CAST(s1 AS DOUBLE) / n / 10000 AS mean28,
       sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) / n / 10000 AS std28,
       (rate - CAST(s1 AS DOUBLE) / n / 10000) / (sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) / n / 10000) AS z
FROM hist
WHERE n >= 7 AND n * s2 - s1 * s1 > 0 AND (n * r - s1) * (n * r - s1) > 9 * (n * s2 - s1 * s1)
