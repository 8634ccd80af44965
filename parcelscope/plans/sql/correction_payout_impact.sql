-- Monthly pay per site and KPI under the current rules and under each correction alone.
-- A correction replaces the ledger rows of the KPIs it changes and keeps the rest.
-- uses: bonus_ledger, delivery_sla_weekend, pending_return_grace, extended_hold_returns, bonus_ledger_deduped
WITH runs AS (
    SELECT 'current' AS rule_set, kpi, site, kpi_date, payable FROM bonus_ledger
    UNION ALL
    SELECT 'weekend_rule', kpi, site, kpi_date, payable FROM bonus_ledger WHERE kpi <> 'SASC KPI'
    UNION ALL
    SELECT 'weekend_rule', kpi, site, kpi_date, payable FROM delivery_sla_weekend
    UNION ALL
    SELECT 'pending_grace', kpi, site, kpi_date, payable FROM bonus_ledger WHERE kpi <> 'Vendor return KPI'
    UNION ALL
    SELECT 'pending_grace', kpi, site, kpi_date, payable FROM pending_return_grace
    UNION ALL
    SELECT 'exempt_hold', kpi, site, kpi_date, payable FROM bonus_ledger WHERE kpi <> 'Vendor return KPI'
    UNION ALL
    SELECT 'exempt_hold', kpi, site, kpi_date, payable FROM extended_hold_returns
    UNION ALL
    SELECT 'dedupe_scans', kpi, site, kpi_date, payable FROM bonus_ledger_deduped
)
SELECT CAST(date_trunc('month', kpi_date) AS DATE) AS month, site, kpi,
       CAST(SUM(CASE WHEN rule_set = 'current' THEN COALESCE(payable, 0) ELSE 0 END) AS BIGINT) AS "current",
       CAST(SUM(CASE WHEN rule_set = 'weekend_rule' THEN COALESCE(payable, 0) ELSE 0 END) AS BIGINT) AS weekend_rule,
       CAST(SUM(CASE WHEN rule_set = 'pending_grace' THEN COALESCE(payable, 0) ELSE 0 END) AS BIGINT) AS pending_grace,
       CAST(SUM(CASE WHEN rule_set = 'exempt_hold' THEN COALESCE(payable, 0) ELSE 0 END) AS BIGINT) AS exempt_hold,
       CAST(SUM(CASE WHEN rule_set = 'dedupe_scans' THEN COALESCE(payable, 0) ELSE 0 END) AS BIGINT) AS dedupe_scans
FROM runs
GROUP BY 1, 2, 3
