-- Unrounded KPI hits, totals and rate per site and day.
-- uses: arrival_matches, arrival_facts, delivery_facts, kpi_counts
SELECT kpi, site, kpi_date, hits, total, CAST(hits AS DOUBLE) / total AS rate FROM kpi_counts
