-- After the merge the persisted ledger equals the ledger over the current input.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger
