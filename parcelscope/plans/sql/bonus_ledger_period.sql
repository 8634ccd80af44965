-- The July 2023 ledger; late scans of July parcels still count.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger WHERE kpi_date BETWEEN DATE '2023-07-01' AND DATE '2023-07-31'
