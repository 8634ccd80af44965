-- Network pay per KPI under every whole-percent target, each row re-priced.
-- uses: kpi_counts, kpi_targets
SELECT t.kpi, CAST(g.target_pct AS INTEGER) AS target_pct,
       CAST(SUM(CASE WHEN 200 * c.hits >= (2 * g.target_pct - 1) * c.total
                     THEN coalesce(c.bonus_volume * t.unit_pay, 0) ELSE 0 END) AS BIGINT) AS total_payable,
       CAST(SUM(CASE WHEN 200 * c.hits >= (2 * g.target_pct - 1) * c.total THEN 1 ELSE 0 END) AS BIGINT)
           AS paying_rows
FROM kpi_targets t
CROSS JOIN range(0, 101) AS g(target_pct)
LEFT JOIN kpi_counts c ON c.kpi = t.kpi
GROUP BY 1, 2
