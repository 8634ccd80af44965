-- Site-days below a KPI target, with the least hit count that would have met it.
-- uses: kpi_counts, kpi_targets
SELECT c.kpi, c.site, c.kpi_date, c.hits, c.total,
       CAST(t.target_pct AS INTEGER) AS target_pct,
       CAST(((2 * t.target_pct - 1) * c.total + 199) // 200 AS BIGINT) AS hits_needed,
       CAST(((2 * t.target_pct - 1) * c.total + 199) // 200 - c.hits AS BIGINT) AS shortfall,
       CAST(t.unit_pay AS INTEGER) AS unit_pay
FROM kpi_counts c JOIN kpi_targets t ON t.kpi = c.kpi
WHERE 200 * c.hits < (2 * t.target_pct - 1) * c.total
