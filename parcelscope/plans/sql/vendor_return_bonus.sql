-- The bonus ledger rows of KPI 'Vendor return KPI'.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger WHERE kpi IN ('Vendor return KPI')
