-- The ledger with default targets and pay equals the bonus ledger.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger
