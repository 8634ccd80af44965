-- The bonus ledger rows of KPI 'SASC KPI'.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger WHERE kpi IN ('SASC KPI')
