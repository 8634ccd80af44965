-- The daily bonus ledger; how the tables are stored does not change it.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger
