-- Runs of calendar-consecutive days per site and KPI with the same target outcome.
-- uses: kpi_counts, kpi_targets
WITH days AS (
    SELECT c.kpi, c.site, c.kpi_date,
           CAST(CASE WHEN 200 * c.hits >= (2 * t.target_pct - 1) * c.total THEN 1 ELSE 0 END AS INTEGER) AS met
    FROM kpi_counts c JOIN kpi_targets t ON t.kpi = c.kpi
),
numbered AS (
    SELECT *, date_diff('day', DATE '1970-01-01', kpi_date)
              - ROW_NUMBER() OVER (PARTITION BY kpi, site, met ORDER BY kpi_date) AS run
    FROM days
)
SELECT kpi, site, met, MIN(kpi_date) AS start_date, MAX(kpi_date) AS end_date, CAST(COUNT(*) AS BIGINT) AS days
FROM numbered
GROUP BY kpi, site, met, run
