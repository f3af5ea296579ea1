-- All cleaned columns of each fundraiser's winning row.
-- uses: typed_fundraisers
SELECT * EXCLUDE (raw, source_index, copy_no)
FROM typed_fundraisers
WHERE copy_no = 1 AND fund_id IS NOT NULL
