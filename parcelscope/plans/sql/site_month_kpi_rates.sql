-- Monthly KPI rates per site from summed monthly counts.
-- uses: kpi_counts
SELECT kpi, site, CAST(date_trunc('month', kpi_date) AS DATE) AS month,
       CAST(SUM(hits) AS BIGINT) AS hits, CAST(SUM(total) AS BIGINT) AS total,
       CAST((20000 * SUM(hits) + SUM(total)) // (2 * SUM(total)) AS DOUBLE) / 10000 AS rate
FROM kpi_counts GROUP BY 1, 2, 3
