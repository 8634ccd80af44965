-- The bonus ledger rows of KPI 'COD', 'Prepaid'.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger WHERE kpi IN ('COD', 'Prepaid')
