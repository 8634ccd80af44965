-- The daily bonus ledger: rate rounded half away from zero to 4 places, pay gated on
-- the same fraction rounded to 2 places, both in exact integer arithmetic.
-- uses: kpi_counts, kpi_targets
SELECT c.kpi, c.site, c.kpi_date, c.bonus_volume,
       CAST((20000 * c.hits + c.total) // (2 * c.total) AS DOUBLE) / 10000 AS rate,
       CAST(CASE WHEN 200 * c.hits >= (2 * t.target_pct - 1) * c.total
                 THEN c.bonus_volume * t.unit_pay ELSE 0 END AS BIGINT) AS payable
FROM kpi_counts c JOIN kpi_targets t ON t.kpi = c.kpi
