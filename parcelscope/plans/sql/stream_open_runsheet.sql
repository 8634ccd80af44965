-- Once every file is consumed, the live list equals the open attempts over the whole input.
-- uses: open_runsheet_items
SELECT * FROM open_runsheet_items
