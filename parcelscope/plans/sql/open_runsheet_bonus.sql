-- The bonus ledger rows of KPI 'Open Runsheet'.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger WHERE kpi IN ('Open Runsheet')
