-- Once every file is consumed, the streamed ledger equals the ledger over the whole input.
-- uses: bonus_ledger
SELECT * FROM bonus_ledger
