-- KPI hits and totals summed per site type label and day.
-- uses: kpi_counts
SELECT CASE WHEN s.site IS NULL THEN 'MISSING' WHEN s.type IS NULL THEN 'NONE' ELSE s.type END AS site_type,
       c.kpi, c.kpi_date, CAST(SUM(c.hits) AS BIGINT) AS hits, CAST(SUM(c.total) AS BIGINT) AS total,
       CAST(SUM(c.hits) AS DOUBLE) / SUM(c.total) AS rate
FROM kpi_counts c LEFT JOIN site s ON s.site = c.site
GROUP BY 1, 2, 3
