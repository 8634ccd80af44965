-- Each ledger row priced against its peer group's pooled rate of the previous month
-- (whole percent, half away from zero), or the network target without peer history.
-- uses: kpi_counts, kpi_targets
WITH lookup AS (
    SELECT site, MIN(type) AS type FROM site GROUP BY site
),
labelled AS (
    SELECT c.*, date_trunc('month', c.kpi_date) AS month,
           CASE WHEN l.site IS NULL THEN 'MISSING' WHEN l.type IS NULL THEN 'NONE' ELSE l.type END AS peer_group
    FROM kpi_counts c LEFT JOIN lookup l ON l.site = c.site
),
peers AS (
    SELECT kpi, peer_group, CAST(month + INTERVAL 1 MONTH AS DATE) AS month,
           CAST((200 * SUM(hits) + SUM(total)) // (2 * SUM(total)) AS INTEGER) AS peer_target_pct
    FROM labelled GROUP BY kpi, peer_group, month
),
priced AS (
    SELECT r.kpi, r.site, r.kpi_date, r.peer_group, r.hits, r.total, r.bonus_volume,
           t.target_pct AS network_target_pct, t.unit_pay, p.peer_target_pct,
           COALESCE(p.peer_target_pct, t.target_pct) AS target_pct
    FROM labelled r
    JOIN kpi_targets t ON t.kpi = r.kpi
    LEFT JOIN peers p ON p.kpi = r.kpi AND p.peer_group = r.peer_group AND p.month = CAST(r.month AS DATE)
)
SELECT kpi, site, kpi_date, peer_group, hits, total,
       CAST((20000 * hits + total) // (2 * total) AS DOUBLE) / 10000 AS rate,
       CAST(network_target_pct AS INTEGER) AS network_target_pct,
       peer_target_pct,
       CAST(target_pct AS INTEGER) AS target_pct,
       CASE WHEN peer_target_pct IS NULL THEN 'network' ELSE 'peers' END AS target_source,
       CAST(CASE WHEN 200 * hits >= (2 * network_target_pct - 1) * total THEN 1 ELSE 0 END AS INTEGER) AS met_network,
       CAST(CASE WHEN 200 * hits >= (2 * target_pct - 1) * total THEN 1 ELSE 0 END AS INTEGER) AS met_target,
       CAST(CASE WHEN 200 * hits >= (2 * network_target_pct - 1) * total THEN bonus_volume * unit_pay ELSE 0 END
            AS BIGINT) AS payable_network,
       CAST(CASE WHEN 200 * hits >= (2 * target_pct - 1) * total THEN bonus_volume * unit_pay ELSE 0 END
            AS BIGINT) AS payable_target
FROM priced
